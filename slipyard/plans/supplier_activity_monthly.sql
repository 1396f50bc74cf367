-- Notes, distinct attachments and notes without pages per supplier and month of reception.
WITH a AS (SELECT DISTINCT attachment_id, note_id FROM bl_attachments),
n AS (
    SELECT n.note_id, n.supplier_name, date_trunc('month', n.received_on) AS month,
           count(a.attachment_id) AS pages
    FROM bl_notes n LEFT JOIN a ON a.note_id = n.note_id
    GROUP BY n.note_id, n.supplier_name, n.received_on
)
SELECT supplier_name, CAST(month AS DATE) AS month, count(*) AS notes, CAST(sum(pages) AS BIGINT) AS pages,
       count(*) FILTER (WHERE pages = 0) AS notes_without_pages
FROM n GROUP BY supplier_name, month
