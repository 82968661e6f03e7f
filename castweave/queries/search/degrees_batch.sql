-- uses: saved_graph_paths, path_report
SELECT * REPLACE (array_to_string(path, '>') AS path) FROM saved_graph_paths LEFT JOIN path_report USING (request_id)
