-- uses: merge_vertices, alternating_edges
SELECT kind, id, name, list(dst ORDER BY dst) AS associations
FROM merge_vertices JOIN (FROM alternating_edges UNION SELECT dst, src FROM alternating_edges) ON src = id
GROUP BY kind, id, name
