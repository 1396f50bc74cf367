-- Notes with no page, one page or several, per UTC month of entry.
WITH n AS (
    SELECT n.note_id, date_trunc('month', CAST(n.entered_at AT TIME ZONE 'UTC' AS DATE)) AS month,
           count(a.note_id) AS pages
    FROM bl_notes n LEFT JOIN bl_attachments a ON a.note_id = n.note_id
    GROUP BY n.note_id, n.entered_at
)
SELECT CAST(month AS DATE) AS month,
       CASE WHEN pages = 0 THEN 'none' WHEN pages = 1 THEN 'single' ELSE 'multiple' END AS page_state,
       count(*) AS notes
FROM n GROUP BY 1, 2
