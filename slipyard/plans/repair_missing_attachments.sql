-- Attachment rows rebuilt from file names, for files of known notes without a row.
WITH c AS (
    SELECT f.storage_path
    FROM bl_page_files f
    WHERE regexp_matches(f.storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$')
      AND NOT EXISTS (SELECT 1 FROM bl_attachments a WHERE a.storage_path = f.storage_path)
)
SELECT regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 3) AS attachment_id,
       regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 1) AS note_id,
       TRY_CAST(nullif(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2), '') AS INTEGER) AS page_index,
       storage_path
FROM c
WHERE regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 1) IN (SELECT note_id FROM bl_notes)
