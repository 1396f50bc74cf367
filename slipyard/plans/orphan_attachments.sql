-- Distinct attachment rows whose note does not exist.
SELECT DISTINCT a.attachment_id, a.note_id, a.page_index, a.storage_path
FROM bl_attachments a
WHERE NOT EXISTS (SELECT 1 FROM bl_notes n WHERE n.note_id = a.note_id)
