-- The 50 latest notes of every supplier, by exact stored name.
SELECT supplier_name, CAST(rank AS INTEGER) AS rank, note_id, note_number, received_on, entered_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_name ORDER BY entered_at DESC, note_id) AS rank
    FROM bl_notes
)
WHERE rank <= 50
