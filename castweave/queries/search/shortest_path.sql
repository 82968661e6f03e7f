-- uses: link_edges, catalog_names
WITH RECURSIVE search(id, path) USING KEY (id) AS (
    SELECT 'tx0000001', ['tx0000001']
    UNION ALL
    SELECT dst, list_append(arg_min(path, src), dst) FROM search JOIN link_edges ON src = id
    WHERE len(path) <= 13 AND dst NOT IN (SELECT id FROM recurring.search)
    GROUP BY dst)
SELECT hop, id, kind, name
FROM (SELECT unnest(range(len(path))) AS hop, unnest(path) AS stop FROM search WHERE id = 'tx0000006')
JOIN catalog_names ON id = stop
