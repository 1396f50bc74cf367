-- Notes whose page indexes (stored, else from the file name) are not exactly 0..n-1.
WITH a AS (
    SELECT DISTINCT attachment_id, note_id, coalesce(page_index, TRY_CAST(nullif(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER)) AS idx
    FROM bl_attachments
),
per_idx AS (SELECT note_id, idx, count(*) AS c FROM a GROUP BY note_id, idx),
per_note AS (
    SELECT note_id, sum(c) AS pages, max(idx) AS max_index,
           list(idx) FILTER (WHERE idx IS NOT NULL) AS idxs,
           count(*) FILTER (WHERE idx IS NOT NULL AND c >= 2) AS repeated,
           bool_or(idx IS NULL) AS has_null, count(idx) AS distinct_idx
    FROM per_idx GROUP BY note_id
)
SELECT note_id, CAST(pages AS BIGINT) AS pages, CAST(max_index AS INTEGER) AS max_index, repeated,
       CAST(len(list_filter(range(0, max_index + 1), lambda x: NOT list_contains(idxs, x))) AS BIGINT)
           AS missing
FROM per_note
WHERE has_null OR distinct_idx <> pages OR max_index <> pages - 1
