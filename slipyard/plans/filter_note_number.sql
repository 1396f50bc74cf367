-- Notes whose number contains 'bl-2024', ignoring case.
SELECT * FROM bl_notes WHERE lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
