-- Days from reception to the UTC date of entry, per supplier.
WITH n AS (
    SELECT supplier_name,
           CAST(date_diff('day', received_on, CAST(entered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag
    FROM bl_notes
)
SELECT supplier_name, count(*) AS notes, CAST(avg(lag) AS DOUBLE) AS avg_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 7) AS late_notes, count(*) FILTER (WHERE lag < 0) AS future_dated
FROM n GROUP BY supplier_name
