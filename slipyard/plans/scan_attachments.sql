-- The stored attachment rows, unchanged.
SELECT attachment_id, note_id, page_index, storage_path FROM bl_attachments
