-- The 50 latest notes whose supplier contains 'primeurs' and whose number
-- contains 'bl-2024' (case-insensitive LIKE), with page paths in page order.
WITH matches AS (
    SELECT note_id, note_number, supplier_name, received_on, entered_at
    FROM bl_notes
    WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
      AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY entered_at DESC, note_id) AS rank
    FROM matches
    QUALIFY rank <= 50
),
pages AS (
    SELECT a.note_id,
           list(a.storage_path ORDER BY coalesce(a.page_index,
                TRY_CAST(regexp_extract(a.storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2) AS INTEGER)),
                a.storage_path) AS page_paths
    FROM bl_attachments a
    JOIN ranked r ON r.note_id = a.note_id
    GROUP BY a.note_id
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.note_id, r.note_number, r.supplier_name, r.received_on,
       coalesce(p.page_paths, []::VARCHAR[]) AS page_paths,
       CAST(coalesce(len(p.page_paths), 0) AS INTEGER) AS page_count
FROM ranked r
LEFT JOIN pages p ON p.note_id = r.note_id
