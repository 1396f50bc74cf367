-- Names linked by usable requests of known notes (stored name to new name),
-- grouped into connected components of two names or more.
WITH RECURSIVE ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
links AS (
    SELECT n.supplier_name AS a, trim(r.new_name, (SELECT c FROM ws)) AS b
    FROM bl_rename_requests r
    JOIN bl_notes n ON n.note_id = r.note_id
    WHERE coalesce(trim(r.new_name, (SELECT c FROM ws)), '') <> ''
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
clusters AS (
    SELECT node, min(other) AS cluster, count(DISTINCT other) AS names
    FROM reach GROUP BY node
),
counts AS (SELECT supplier_name, count(*) AS notes FROM bl_notes GROUP BY supplier_name)
SELECT c.node AS supplier_name, c.cluster, c.names, coalesce(k.notes, 0) AS notes
FROM clusters c
LEFT JOIN counts k ON k.supplier_name = c.node
WHERE c.names >= 2
