-- Every note whose supplier contains 'Société', ignoring case only.
SELECT note_id, note_number, supplier_name, received_on, entered_at
FROM bl_notes
WHERE lower(supplier_name) LIKE '%' || lower('Société') || '%' ESCAPE '\'
