-- Distinct attachment rows whose path has no file in the page store.
SELECT DISTINCT a.attachment_id, a.note_id, a.storage_path
FROM bl_attachments a
WHERE NOT EXISTS (SELECT 1 FROM bl_page_files f WHERE f.storage_path = a.storage_path)
