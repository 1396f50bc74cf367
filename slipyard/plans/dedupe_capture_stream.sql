-- One row per (session_id, event_seq): its first delivery, without the photo bytes.
SELECT session_id, event_seq, event_time, uploaded_at, action, note_number, supplier_name
FROM bl_capture_log
QUALIFY row_number() OVER (PARTITION BY session_id, event_seq ORDER BY uploaded_at) = 1
