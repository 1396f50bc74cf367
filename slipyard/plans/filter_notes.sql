-- Notes matching both standard search terms.
SELECT * FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
