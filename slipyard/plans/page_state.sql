-- Every note's page count and page state.
SELECT n.note_id, CAST(count(a.note_id) AS INTEGER) AS page_count,
       CASE WHEN count(a.note_id) = 0 THEN 'none' WHEN count(a.note_id) = 1 THEN 'single'
            ELSE 'multiple' END AS page_state
FROM bl_notes n LEFT JOIN bl_attachments a ON a.note_id = n.note_id
GROUP BY n.note_id
