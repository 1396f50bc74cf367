-- Files, bytes and largest file per supplier, over distinct attachments with a note and a file.
WITH a AS (SELECT DISTINCT attachment_id, note_id, storage_path FROM bl_attachments)
SELECT n.supplier_name, count(*) AS files, CAST(sum(f.length) AS BIGINT) AS bytes, max(f.length) AS largest
FROM a
JOIN bl_notes n ON n.note_id = a.note_id
JOIN bl_page_files f ON f.storage_path = a.storage_path
GROUP BY n.supplier_name
