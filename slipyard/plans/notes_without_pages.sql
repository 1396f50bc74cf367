-- Notes that no attachment row points at.
SELECT n.note_id, n.note_number, n.supplier_name, n.received_on, n.entered_at
FROM bl_notes n
WHERE NOT EXISTS (SELECT 1 FROM bl_attachments a WHERE a.note_id = n.note_id)
