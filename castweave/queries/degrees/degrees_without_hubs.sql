-- uses: most_credited, link_edges, source_degrees
WITH RECURSIVE hubs AS MATERIALIZED (
    SELECT person_id FROM most_credited WHERE person_id <> 'nx0000002' ORDER BY place LIMIT 10),
walk(id, hops) AS (
    SELECT 'nx0000002', 0::BIGINT
    UNION
    SELECT dst, hops + 1 FROM walk JOIN link_edges ON src = id WHERE hops < 12 AND dst NOT IN (FROM hubs))
SELECT person_id, degrees AS degrees_before, min(hops) // 2 AS degrees_after
FROM source_degrees ANTI JOIN hubs USING (person_id) LEFT JOIN walk ON id = person_id
GROUP BY ALL
