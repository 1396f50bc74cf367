-- Every note with its page count, page state and display label.
WITH counts AS (
    SELECT n.note_id, n.note_number, n.supplier_name, count(a.note_id) AS page_count
    FROM bl_notes n
    LEFT JOIN bl_attachments a ON a.note_id = n.note_id
    GROUP BY n.note_id, n.note_number, n.supplier_name
)
SELECT note_id,
       CAST(page_count AS INTEGER) AS page_count,
       CASE WHEN page_count = 0 THEN 'none' WHEN page_count = 1 THEN 'single' ELSE 'multiple' END AS page_state,
       note_number || ' - ' || supplier_name || ' (' || CAST(page_count AS VARCHAR) || ' page(s))' AS label
FROM counts
