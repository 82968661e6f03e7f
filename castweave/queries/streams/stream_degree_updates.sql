-- uses: stream_credit_upsert, source_degrees
WITH RECURSIVE pairs AS (
    FROM stream_credit_upsert SEMI JOIN titles USING (title_id) SEMI JOIN people USING (person_id)),
edges AS MATERIALIZED (
    SELECT person_id AS src, title_id AS dst FROM pairs UNION ALL SELECT title_id, person_id FROM pairs),
walk(id, hops) AS (
    SELECT person_id, 0::BIGINT FROM people WHERE person_id = 'nx0000002'
    UNION
    SELECT dst, hops + 1 FROM walk JOIN edges ON src = id WHERE hops < 12),
afterwards AS (SELECT id AS person_id, min(hops) // 2 AS degrees_after FROM walk WHERE hops % 2 = 0 GROUP BY id)
SELECT person_id, degrees AS degrees_before, degrees_after FROM source_degrees FULL JOIN afterwards USING (person_id)
WHERE degrees IS DISTINCT FROM degrees_after
