-- Notes, distinct attachments and distinct suppliers per UTC day of entry.
WITH a AS (SELECT DISTINCT attachment_id, note_id FROM bl_attachments),
n AS (
    SELECT n.note_id, n.supplier_name, CAST(n.entered_at AT TIME ZONE 'UTC' AS DATE) AS day,
           count(a.attachment_id) AS pages
    FROM bl_notes n LEFT JOIN a ON a.note_id = n.note_id
    GROUP BY n.note_id, n.supplier_name, n.entered_at
)
SELECT day, count(*) AS notes, CAST(sum(pages) AS BIGINT) AS pages, count(DISTINCT supplier_name) AS suppliers
FROM n GROUP BY day
