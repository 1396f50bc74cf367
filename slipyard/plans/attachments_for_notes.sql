-- Attachment rows of the notes the standard search returns.
WITH top AS (
    SELECT note_id FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
    ORDER BY entered_at DESC, note_id LIMIT 50
)
SELECT a.* FROM bl_attachments a WHERE a.note_id IN (SELECT note_id FROM top)
