-- One status per note from its distinct attachments and their files.
WITH a AS (SELECT DISTINCT attachment_id, note_id, storage_path FROM bl_attachments),
checked AS (
    SELECT a.note_id,
           f.storage_path IS NULL AS missing,
           f.storage_path IS NOT NULL AND (coalesce(octet_length(f.content), 0) = 0
               OR left(hex(f.content), 6) <> 'FFD8FF' OR right(hex(f.content), 4) <> 'FFD9') AS damaged
    FROM a LEFT JOIN bl_page_files f ON f.storage_path = a.storage_path
),
per_note AS (
    SELECT note_id, count(*) AS pages, count(*) FILTER (WHERE missing) AS missing,
           count(*) FILTER (WHERE damaged) AS damaged
    FROM checked GROUP BY note_id
)
SELECT n.note_id, coalesce(p.pages, 0) AS pages, coalesce(p.missing, 0) AS missing,
       coalesce(p.damaged, 0) AS damaged,
       CASE WHEN coalesce(p.pages, 0) = 0 THEN 'no_pages'
            WHEN p.missing > 0 THEN 'missing_files'
            WHEN p.damaged > 0 THEN 'damaged_files'
            ELSE 'complete' END AS status
FROM bl_notes n LEFT JOIN per_note p ON p.note_id = n.note_id
