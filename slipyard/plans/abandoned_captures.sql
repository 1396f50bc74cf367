-- Pages no accepted save submitted: dropped by a clear, or still staged at the end.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
e AS (
    SELECT * FROM bl_capture_log
    QUALIFY row_number() OVER (PARTITION BY session_id, event_seq ORDER BY uploaded_at) = 1
),
f AS (
    SELECT *, action = 'add' AND content IS NOT NULL AS is_page, action = 'save' AS is_save,
           coalesce(trim(note_number, (SELECT c FROM ws)), '') <> ''
             AND coalesce(trim(supplier_name, (SELECT c FROM ws)), '') <> '' AS valid
    FROM e
),
g AS (
    SELECT *, coalesce(sum(CASE WHEN action = 'clear' OR (is_save AND valid) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY session_id ORDER BY event_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run,
              action = 'clear' OR (is_save AND valid) AS is_reset,
              coalesce(sum(CASE WHEN is_page THEN 1 ELSE 0 END)
                  OVER (PARTITION BY session_id ORDER BY event_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS adds_before
    FROM f
),
h AS (
    SELECT *, CAST(adds_before - min(adds_before) OVER (PARTITION BY session_id, run) AS INTEGER) AS staged
    FROM g
),
closers AS (SELECT session_id, run, event_seq AS close_seq, is_save AS closed_by_save FROM h WHERE is_reset),
pages AS (
    SELECT h.*, c.close_seq, c.closed_by_save
    FROM h LEFT JOIN closers c ON c.session_id = h.session_id AND c.run = h.run
    WHERE h.is_page
)
SELECT session_id, event_seq, event_time,
       CASE WHEN close_seq IS NULL THEN 'pending' ELSE 'cleared' END AS fate
FROM pages WHERE NOT coalesce(closed_by_save, false)
