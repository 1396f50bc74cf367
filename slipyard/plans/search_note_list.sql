-- Every typed supplier and number searched among the stored notes, 50 latest matches each.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
terms AS (
    SELECT DISTINCT field, lower(trim(term, (SELECT c FROM ws))) AS term
    FROM (SELECT 'supplier' AS field, supplier_name AS term FROM bl_submissions
          UNION ALL SELECT 'number', note_number FROM bl_submissions)
    WHERE trim(term, (SELECT c FROM ws)) <> ''
),
valid AS (
    SELECT * FROM terms
    WHERE NOT contains(regexp_replace('%' || term || '%', '\\[%_\\]', '', 'g'), '\')
),
hits AS (
    SELECT field, term, note_id,
           row_number() OVER (PARTITION BY field, term ORDER BY entered_at DESC, note_id) AS rank,
           count(*) OVER (PARTITION BY field, term) AS matches
    FROM valid JOIN bl_notes
      ON lower(CASE field WHEN 'supplier' THEN supplier_name ELSE note_number END) LIKE '%' || term || '%' ESCAPE '\'
)
SELECT t.field, t.term, CAST(coalesce(h.rank, 0) AS INTEGER) AS rank, h.note_id, coalesce(h.matches, 0) AS matches
FROM terms t LEFT JOIN (SELECT * FROM hits WHERE rank <= 50) h ON h.field = t.field AND h.term = t.term
