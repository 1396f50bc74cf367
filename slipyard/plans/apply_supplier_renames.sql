-- Every note, its supplier replaced by its winning request's name when that differs.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
usable AS (
    SELECT request_id, note_id, trim(new_name, (SELECT c FROM ws)) AS new_name, requested_at
    FROM bl_rename_requests
    WHERE coalesce(trim(new_name, (SELECT c FROM ws)), '') <> ''
),
win AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT n.note_id, n.note_number, coalesce(w.new_name, n.supplier_name) AS supplier_name,
       n.received_on, n.entered_at
FROM bl_notes n
LEFT JOIN win w ON w.note_id = n.note_id
