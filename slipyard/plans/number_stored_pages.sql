-- Display number and label of every stored page within its note.
WITH numbered AS (
    SELECT attachment_id, note_id, storage_path,
           CAST(row_number() OVER (
               PARTITION BY note_id
               ORDER BY coalesce(page_index,
                        TRY_CAST(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2) AS INTEGER)),
                        storage_path, attachment_id) AS INTEGER) AS page_number
    FROM bl_attachments
)
SELECT attachment_id, note_id, storage_path, page_number, 'Page ' || CAST(page_number AS VARCHAR) AS page_label
FROM numbered
