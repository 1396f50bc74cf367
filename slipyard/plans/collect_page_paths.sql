-- One ordered list of page paths per note id of the attachment table.
SELECT note_id,
       list(storage_path ORDER BY coalesce(page_index,
            TRY_CAST(regexp_extract(storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 2) AS INTEGER)),
            storage_path) AS page_paths,
       CAST(count(*) AS INTEGER) AS page_count
FROM bl_attachments
GROUP BY note_id
