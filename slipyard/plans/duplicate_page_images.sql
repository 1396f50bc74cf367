-- Non-empty files whose bytes equal those of another file.
WITH f AS (SELECT storage_path, content FROM bl_page_files WHERE octet_length(content) > 0),
g AS (
    SELECT content, min(storage_path) AS group_path, count(*) AS copies
    FROM f GROUP BY content HAVING count(*) >= 2
)
SELECT f.storage_path, g.group_path, g.copies, md5(f.content) AS content_md5
FROM f JOIN g ON g.content = f.content
