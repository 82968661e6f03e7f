-- uses: most_credited, link_edges
WITH RECURSIVE walk(id, hub_id, hops) AS (
    SELECT person_id, person_id, 0::BIGINT FROM most_credited WHERE place <= 100
    UNION ALL
    SELECT dst, min(hub_id), hops + 1 FROM walk JOIN link_edges ON src = id WHERE hops < 12 GROUP BY dst, hops)
SELECT id AS person_id, arg_min(hub_id, hops) AS hub_id, min(hops) // 2 AS degrees
FROM walk WHERE hops % 2 = 0 GROUP BY id
