-- Distinct photos whose submission key appears in no submission.
SELECT DISTINCT p.submission_key, p.capture_seq, CAST(octet_length(p.content) AS BIGINT) AS length
FROM bl_submission_photos p
WHERE NOT EXISTS (SELECT 1 FROM bl_submissions s WHERE s.submission_key = p.submission_key)
