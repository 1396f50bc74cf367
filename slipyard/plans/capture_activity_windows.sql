-- Distinct events and sessions per (UTC hour, action) of device time.
WITH e AS (SELECT DISTINCT session_id, event_seq, event_time, action FROM bl_capture_log)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, action,
       count(*) AS events, count(DISTINCT session_id) AS sessions
FROM e GROUP BY 1, 2
