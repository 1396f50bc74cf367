-- Photos of accepted submissions with ids derived from the submission key.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
s AS (SELECT DISTINCT * FROM bl_submissions),
t AS (
    SELECT submission_key, trim(note_number, (SELECT c FROM ws)) AS note_number,
           trim(supplier_name, (SELECT c FROM ws)) AS supplier_name, received_on
    FROM s
),
p AS (SELECT submission_key, count(DISTINCT capture_seq) AS n FROM bl_submission_photos GROUP BY 1),
v AS (
    SELECT t.*, CAST(coalesce(p.n, 0) AS INTEGER) AS page_count,
           CASE WHEN coalesce(t.note_number, '') = '' OR coalesce(t.supplier_name, '') = ''
                THEN 'missing_field'
                WHEN coalesce(p.n, 0) = 0 THEN 'no_pages' ELSE 'accepted' END AS status
    FROM t LEFT JOIN p ON p.submission_key = t.submission_key
),
ids AS (
    SELECT DISTINCT ph.submission_key, ph.capture_seq,
           md5('note:' || ph.submission_key) AS nh,
           md5('page:' || ph.submission_key || ':' || CAST(ph.capture_seq AS VARCHAR)) AS ah
    FROM bl_submission_photos ph JOIN v ON v.submission_key = ph.submission_key
    WHERE v.status = 'accepted'
)
SELECT submission_key, capture_seq,
       substr(nh, 1, 8) || '-' || substr(nh, 9, 4) || '-' || substr(nh, 13, 4) || '-' || substr(nh, 17, 4) || '-' || substr(nh, 21, 12) AS note_id,
       substr(ah, 1, 8) || '-' || substr(ah, 9, 4) || '-' || substr(ah, 13, 4) || '-' || substr(ah, 17, 4) || '-' || substr(ah, 21, 12) AS attachment_id
FROM ids
