-- uses: alternating_edges
WITH RECURSIVE ways AS (
    SELECT src, dst, true AS outward FROM alternating_edges UNION ALL SELECT dst, src, false FROM alternating_edges),
walk(id, outward, hops) AS (
    SELECT 'ny0000002', unnest([true, false]), 0::BIGINT
    UNION
    SELECT dst, walk.outward, hops + 1 FROM walk JOIN ways ON src = id AND ways.outward = walk.outward WHERE hops < 12)
SELECT id AS person_id, min(hops // 2) FILTER (outward) AS degrees_from,
       min(hops // 2) FILTER (NOT outward) AS degrees_to
FROM walk WHERE hops % 2 = 0
GROUP BY id
HAVING degrees_from IS DISTINCT FROM degrees_to
