-- The capture log with one row per (session_id, event_seq): its earliest delivery.
SELECT session_id, event_seq, event_time, uploaded_at, action, content,
       note_number, supplier_name, received_on
FROM bl_capture_log
QUALIFY row_number() OVER (PARTITION BY session_id, event_seq ORDER BY uploaded_at) = 1
