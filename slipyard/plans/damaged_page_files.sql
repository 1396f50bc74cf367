-- Files that are empty, do not start with FF D8 FF, or do not end with FF D9.
SELECT storage_path, length, problem
FROM (
    SELECT storage_path, length,
           CASE WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
                WHEN left(hex(content), 6) <> 'FFD8FF' THEN 'not_jpeg'
                WHEN right(hex(content), 4) <> 'FFD9' THEN 'truncated' END AS problem
    FROM bl_page_files
)
WHERE problem IS NOT NULL
