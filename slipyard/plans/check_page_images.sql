-- The stand-in page check on every stored file.
SELECT storage_path, CAST(octet_length(content) AS BIGINT) AS length,
       coalesce(octet_length(content) >= 4 AND left(hex(content), 6) = 'FFD8FF'
                AND right(hex(content), 4) = 'FFD9', false) AS analysis_ok,
       CASE WHEN NOT coalesce(octet_length(content) >= 4 AND left(hex(content), 6) = 'FFD8FF'
                AND right(hex(content), 4) = 'FFD9', false)
            THEN 'page is not a complete JPEG image: ' ||
                 CASE WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
                      WHEN left(hex(content), 6) <> 'FFD8FF' THEN 'not_jpeg'
                      WHEN right(hex(content), 4) <> 'FFD9' THEN 'truncated'
                      ELSE 'too short' END END AS warning,
       true AS content_unchanged
FROM bl_page_files
