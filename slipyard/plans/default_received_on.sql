-- Submissions with a missing reception date set to the batch date 2026-01-01.
SELECT DISTINCT submission_key, coalesce(received_on, DATE '2026-01-01') AS received_on
FROM bl_submissions
