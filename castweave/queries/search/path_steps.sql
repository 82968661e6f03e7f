-- uses: saved_graph_paths, merge_vertices
SELECT request_id, step, a.id AS from_id, a.name AS from_name, t.id AS title_id, t.name AS title_name,
       b.id AS to_id, b.name AS to_name
FROM (SELECT request_id, path, unnest(range(1, degrees + 1)) AS step FROM saved_graph_paths)
JOIN merge_vertices a ON a.id = path[2 * step - 1]
JOIN merge_vertices t ON t.id = path[2 * step]
JOIN merge_vertices b ON b.id = path[2 * step + 1]
