-- uses: explode_associations, alternating_edges
WITH RECURSIVE edges AS (FROM explode_associations SEMI JOIN alternating_edges USING (src, dst)),
resolved AS (
    SELECT min(src) FILTER (src_name = 'Doravel Kintrosse' AND dst_name = 'The Bells of Karrowmere') AS source_id,
           min(src) FILTER (src_name = 'Sarneth Yulvarro' AND dst_name = 'Smoke at Ildrasay') AS target_id
    FROM edges WHERE src LIKE 'n%'),
search(id, hops, path, told) USING KEY (id) AS (
    SELECT source_id, 0::BIGINT, source_id, 'Doravel Kintrosse' FROM resolved WHERE source_id IS NOT NULL
    UNION ALL
    SELECT dst, hops + 1, arg_min(path, src) || '>' || dst,
           arg_min(told, src) || if(hops % 2 = 0, ' was in ' || name, ' with ' || name || chr(10) || name)
    FROM search JOIN (SELECT src, dst, coalesce(dst_name, '\N') AS name FROM edges) ON src = id
    WHERE hops < 12 AND dst NOT IN (SELECT id FROM recurring.search)
    GROUP BY dst, name, hops)
SELECT source_id, target_id,
       CASE WHEN source_id IS NULL THEN 'unknown_source' WHEN target_id IS NULL THEN 'unknown_target'
            WHEN path IS NULL THEN 'no_path' ELSE 'found' END AS status,
       hops // 2 AS degrees, path,
       if(status = 'no_path', 'No Connections Found', told || ' was found in ' || degrees || ' steps') AS report
FROM resolved LEFT JOIN search ON id = target_id
