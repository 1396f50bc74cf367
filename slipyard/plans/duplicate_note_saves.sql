-- Notes with equal number, supplier and reception date, chained by entries at most 1 hour apart.
WITH o AS (
    SELECT note_id, note_number, supplier_name, received_on, entered_at,
           lag(entered_at) OVER w AS prev
    FROM bl_notes
    WINDOW w AS (PARTITION BY note_number, supplier_name, received_on ORDER BY entered_at, note_id)
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR entered_at - prev > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY note_number, supplier_name, received_on
                        ORDER BY entered_at, note_id ROWS UNBOUNDED PRECEDING) AS grp
    FROM o
),
g AS (
    SELECT *, first_value(note_id) OVER (PARTITION BY note_number, supplier_name, received_on, grp
                                         ORDER BY entered_at, note_id) AS group_id,
              count(*) OVER (PARTITION BY note_number, supplier_name, received_on, grp) AS copies
    FROM s
)
SELECT note_id, group_id, note_id = group_id AS keep, copies
FROM g WHERE copies >= 2
