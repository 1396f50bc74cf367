-- The stored notes, unchanged.
SELECT note_id, note_number, supplier_name, received_on, entered_at FROM bl_notes
