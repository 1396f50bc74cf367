-- How many notes the standard search matches, and how many the limit of 50 returns.
SELECT count(*) AS matched, least(count(*), 50) AS returned
FROM bl_notes
WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
  AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
