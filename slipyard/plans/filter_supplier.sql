-- Notes whose supplier contains 'primeurs', ignoring case.
SELECT * FROM bl_notes WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
