-- uses: merge_vertices
SELECT src, dst, count(*) AS times, src_name, name AS dst_name, id IS NULL AS dead_end
FROM (SELECT id AS src, name AS src_name, unnest(associations) AS dst FROM merge_vertices)
LEFT JOIN merge_vertices ON id = dst
GROUP BY ALL
