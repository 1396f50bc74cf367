-- Bytes of every distinct attachment path from the page store, or an error when absent.
WITH p AS (SELECT DISTINCT storage_path FROM bl_attachments)
SELECT p.storage_path, f.content,
       CASE WHEN f.storage_path IS NULL THEN 'file not found in the page store' END AS error
FROM p LEFT JOIN bl_page_files f ON f.storage_path = p.storage_path
