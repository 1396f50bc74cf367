-- Pages of all notes after retried saves (equal number, supplier and date, entries at most
-- 1 hour apart) are merged: a page goes if an earlier copy has the same bytes.
WITH o AS (
    SELECT *, lag(entered_at) OVER (PARTITION BY note_number, supplier_name, received_on
                                    ORDER BY entered_at, note_id) AS prev
    FROM bl_notes
),
s AS (
    SELECT *, sum(CASE WHEN entered_at - prev <= INTERVAL 1 HOUR THEN 0 ELSE 1 END)
                  OVER (PARTITION BY note_number, supplier_name, received_on
                        ORDER BY entered_at, note_id ROWS UNBOUNDED PRECEDING) AS grp
    FROM o
),
g AS (
    SELECT note_id, row_number() OVER w AS copy, first_value(note_id) OVER w AS kept
    FROM s WINDOW w AS (PARTITION BY note_number, supplier_name, received_on, grp ORDER BY entered_at, note_id)
),
pages AS (
    SELECT a.*, g.copy, g.kept, CASE WHEN octet_length(f.content) > 0 THEN f.content END AS content
    FROM (SELECT DISTINCT * FROM bl_attachments) a JOIN g USING (note_id)
    LEFT JOIN bl_page_files f ON f.storage_path = a.storage_path
),
remaining AS (
    SELECT * FROM pages p
    WHERE NOT EXISTS (SELECT 1 FROM pages e
                      WHERE e.kept = p.kept AND e.copy < p.copy AND e.content = p.content)
)
SELECT attachment_id, kept AS note_id,
       CAST(row_number() OVER (
           PARTITION BY kept
           ORDER BY copy, coalesce(page_index, TRY_CAST(nullif(regexp_extract(
                        storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER)) NULLS LAST,
                    attachment_id) - 1 AS INTEGER) AS page_index,
       storage_path
FROM remaining
