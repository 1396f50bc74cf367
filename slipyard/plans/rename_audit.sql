-- Per note id of the requests: counts, whether the note exists, final name and change.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
per AS (
    SELECT note_id, count(*) AS requests,
           count(*) FILTER (WHERE coalesce(trim(new_name, (SELECT c FROM ws)), '') = '') AS blank
    FROM bl_rename_requests
    GROUP BY note_id
),
usable AS (
    SELECT request_id, note_id, trim(new_name, (SELECT c FROM ws)) AS new_name, requested_at
    FROM bl_rename_requests
    WHERE coalesce(trim(new_name, (SELECT c FROM ws)), '') <> ''
),
win AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT p.note_id, p.requests, p.blank, n.note_id IS NOT NULL AS known,
       CASE WHEN n.note_id IS NOT NULL THEN coalesce(w.new_name, n.supplier_name) END AS final_name,
       coalesce(n.note_id IS NOT NULL AND coalesce(w.new_name, n.supplier_name) <> n.supplier_name,
                false) AS changed
FROM per p
LEFT JOIN bl_notes n ON n.note_id = p.note_id
LEFT JOIN win w ON w.note_id = p.note_id
