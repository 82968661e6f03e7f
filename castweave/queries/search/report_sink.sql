-- uses: catalog_paths, catalog_names
WITH stops AS (SELECT request_id, unnest(path) AS id, unnest(range(len(path))) AS hop FROM catalog_paths),
told AS (
    SELECT request_id, string_agg(CASE WHEN hop = 0 THEN name WHEN hop % 2 = 1 THEN ' was in ' || name
                                       ELSE ' with ' || name || chr(10) || name END, '' ORDER BY hop) AS steps
    FROM stops JOIN (SELECT id, coalesce(name, '\N') AS name FROM catalog_names) USING (id) GROUP BY ALL)
SELECT regexp_replace(source_name || '_' || target_name || '.txt', '[ \t\n\v\f\r]', '', 'g') AS report_name,
       min(request_id) AS request_id,
       arg_min(coalesce(steps || ' was found in ' || degrees || ' steps', 'No Connections Found'), request_id) AS report
FROM catalog_paths JOIN requests USING (request_id) LEFT JOIN told USING (request_id)
WHERE status IN ('found', 'no_path')
GROUP BY report_name
