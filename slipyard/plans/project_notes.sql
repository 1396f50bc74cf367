-- The displayed columns of the standard search result.
SELECT CAST(row_number() OVER (ORDER BY entered_at DESC, note_id) AS INTEGER) AS rank,
       note_id, note_number, supplier_name, received_on
FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
QUALIFY rank <= 50
