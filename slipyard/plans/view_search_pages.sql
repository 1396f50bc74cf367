-- Pages of the 50 latest notes matching 'primeurs' and 'bl-2024', numbered, with their bytes.
WITH ranked AS (
    SELECT note_id
    FROM bl_notes
    WHERE lower(supplier_name) LIKE '%' || lower('primeurs') || '%' ESCAPE '\'
      AND lower(note_number) LIKE '%' || lower('bl-2024') || '%' ESCAPE '\'
    ORDER BY entered_at DESC, note_id
    LIMIT 50
),
pages AS (
    SELECT a.*, CAST(row_number() OVER (
               PARTITION BY a.note_id
               ORDER BY coalesce(a.page_index, TRY_CAST(nullif(regexp_extract(a.storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER)), a.storage_path, a.attachment_id) AS INTEGER) AS page_number,
           count(*) OVER (PARTITION BY a.note_id) AS n
    FROM bl_attachments a JOIN ranked r ON r.note_id = a.note_id
)
SELECT p.note_id, p.page_number, 'Page ' || CAST(p.page_number AS VARCHAR) AS page_label,
       p.storage_path, f.content,
       CASE WHEN f.storage_path IS NULL THEN 'file not found in the page store' END AS error,
       CASE WHEN p.n = 1 THEN 'single' ELSE 'multiple' END AS page_state
FROM pages p LEFT JOIN bl_page_files f ON f.storage_path = p.storage_path
