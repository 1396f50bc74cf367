-- Distinct photos numbered from 0 per submission in capture order.
SELECT submission_key, capture_seq,
       CAST(row_number() OVER (PARTITION BY submission_key ORDER BY capture_seq) - 1 AS INTEGER)
           AS page_index
FROM (SELECT DISTINCT submission_key, capture_seq FROM bl_submission_photos)
