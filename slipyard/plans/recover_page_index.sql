-- Distinct attachment rows, a missing page index read from the file name.
SELECT attachment_id, note_id, storage_path,
       coalesce(page_index, TRY_CAST(nullif(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER)) AS page_index,
       page_index IS NULL AND TRY_CAST(nullif(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER) IS NOT NULL AS recovered
FROM (SELECT DISTINCT * FROM bl_attachments)
