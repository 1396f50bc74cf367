-- Every name each known note carried in turn: the stored one, then each request's that differs from the one before.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
asked AS (
    SELECT r.note_id, trim(new_name, (SELECT c FROM ws)) AS name, request_id, requested_at, n.supplier_name AS stored
    FROM bl_rename_requests r JOIN (SELECT DISTINCT note_id, supplier_name FROM bl_notes) n ON n.note_id = r.note_id
    WHERE coalesce(trim(new_name, (SELECT c FROM ws)), '') <> ''
),
changes AS (
    SELECT * FROM asked
    WINDOW turn AS (PARTITION BY note_id ORDER BY requested_at, request_id)
    QUALIFY name IS DISTINCT FROM
        CASE WHEN row_number() OVER turn = 1 THEN stored ELSE lag(name) OVER turn END
),
carried AS (
    SELECT note_id, 0 AS later, supplier_name, NULL AS request_id, NULL AS changed_at FROM bl_notes
    UNION ALL
    SELECT note_id, 1, name, request_id, requested_at FROM changes
)
SELECT note_id, CAST(row_number() OVER turn AS INTEGER) AS version, supplier_name, request_id, changed_at,
       lead(changed_at) OVER turn AS replaced_at
FROM carried
WINDOW turn AS (PARTITION BY note_id ORDER BY later, changed_at, request_id)
