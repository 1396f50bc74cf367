-- Every note's display label.
SELECT n.note_id, n.note_number || ' - ' || n.supplier_name || ' (' ||
       CAST(count(a.note_id) AS VARCHAR) || ' page(s))' AS label
FROM bl_notes n LEFT JOIN bl_attachments a ON a.note_id = n.note_id
GROUP BY n.note_id, n.note_number, n.supplier_name
