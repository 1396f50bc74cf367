-- Pages of the 50 valid submissions entered last whose supplier contains 'primeurs'.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
photos AS (SELECT DISTINCT * FROM bl_submission_photos),
valid AS (
    SELECT DISTINCT submission_key, submitted_at, trim(note_number, (SELECT c FROM ws)) AS note_number,
           trim(supplier_name, (SELECT c FROM ws)) AS supplier_name
    FROM bl_submissions
    WHERE trim(note_number, (SELECT c FROM ws)) <> '' AND trim(supplier_name, (SELECT c FROM ws)) <> ''
      AND submission_key IN (SELECT submission_key FROM photos)
),
found AS (
    SELECT *, CAST(row_number() OVER (ORDER BY submitted_at DESC, submission_key) AS INTEGER) AS rank
    FROM valid WHERE lower(supplier_name) LIKE '%primeurs%'
)
SELECT rank, submission_key, note_number, supplier_name,
       CAST(row_number() OVER (PARTITION BY submission_key ORDER BY capture_seq) AS INTEGER) AS page_number,
       content,
       substr(hex(content), 1, 6) = 'FFD8FF' AND right(hex(content), 4) = 'FFD9' AS analysis_ok
FROM found JOIN photos USING (submission_key)
WHERE rank <= 50
