-- Lower-cased note numbers held by two notes or more.
SELECT lower(note_number) AS note_number, count(*) AS notes, count(DISTINCT supplier_name) AS suppliers,
       min(entered_at) AS first_entered, max(entered_at) AS last_entered
FROM bl_notes
GROUP BY lower(note_number)
HAVING count(*) >= 2
