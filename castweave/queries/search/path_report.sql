-- uses: saved_graph_paths, path_steps
WITH sentences AS (
    SELECT request_id, string_agg(coalesce(from_name, '\N') || ' was in ' || coalesce(title_name, '\N') || ' with '
                                  || coalesce(to_name, '\N') || chr(10), '' ORDER BY step) AS steps
    FROM path_steps GROUP BY ALL)
SELECT request_id,
       if(status = 'found', concat(steps, target_name, ' was found in ', degrees, ' steps'),
       'No Connections Found') AS report
FROM saved_graph_paths JOIN adjacency_requests USING (request_id) LEFT JOIN sentences USING (request_id)
WHERE status IN ('found', 'no_path')
