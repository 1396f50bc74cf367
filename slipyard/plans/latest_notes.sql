-- The 50 latest notes matching both terms, ranked by entry time then note id.
SELECT note_id, note_number, supplier_name, received_on, entered_at,
       CAST(row_number() OVER (ORDER BY entered_at DESC, note_id) AS INTEGER) AS rank
FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
QUALIFY rank <= 50
