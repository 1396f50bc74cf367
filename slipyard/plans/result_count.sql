-- Rows the standard search returns under its limit of 50.
SELECT least(count(*), 50) AS n FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
