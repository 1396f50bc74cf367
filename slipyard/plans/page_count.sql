-- Every note with its number of attachment rows.
SELECT n.note_id, CAST(count(a.note_id) AS INTEGER) AS page_count
FROM bl_notes n LEFT JOIN bl_attachments a ON a.note_id = n.note_id
GROUP BY n.note_id
