-- Files no attachment row references, with the note id their name carries.
WITH orphans AS (
    SELECT f.storage_path, f.length, f.modified_at,
           CASE WHEN regexp_matches(f.storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$')
                THEN regexp_extract(f.storage_path, '(?:^|/)([^/_]+)_([0-9]+)_([^/_]+)\.jpg$', 1) END AS note_id
    FROM bl_page_files f
    WHERE NOT EXISTS (SELECT 1 FROM bl_attachments a WHERE a.storage_path = f.storage_path)
)
SELECT o.storage_path, o.note_id,
       EXISTS (SELECT 1 FROM bl_notes n WHERE n.note_id = o.note_id) AS note_known,
       o.length, o.modified_at
FROM orphans o
