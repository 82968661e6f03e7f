-- uses: merge_vertices, explode_associations
WITH RECURSIVE search(id, hops, parent_id, path) USING KEY (id) AS (
    SELECT id, 0::BIGINT, NULL::VARCHAR, id FROM merge_vertices WHERE id = 'ny0000002'
    UNION ALL
    SELECT dst, hops + 1, min(src), arg_min(path, src) || '>' || dst
    FROM search JOIN explode_associations ON src = id
    WHERE hops < 13 AND dst NOT IN (SELECT id FROM recurring.search)
    GROUP BY dst, hops)
SELECT id, name, hops, parent_id, path FROM search LEFT JOIN merge_vertices USING (id)
