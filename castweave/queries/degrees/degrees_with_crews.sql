-- uses: crew_credit_merge, source_degrees
WITH RECURSIVE pairs AS (FROM crew_credit_merge SEMI JOIN titles USING (title_id) SEMI JOIN people USING (person_id)),
edges AS MATERIALIZED (
    SELECT person_id AS src, title_id AS dst FROM pairs UNION ALL SELECT title_id, person_id FROM pairs),
walk(id, hops) AS (
    SELECT person_id, 0::BIGINT FROM people WHERE person_id = 'nx0000002'
    UNION
    SELECT dst, hops + 1 FROM walk JOIN edges ON src = id WHERE hops < 12)
SELECT id AS person_id, min(hops) // 2 AS degrees, min(source_degrees.degrees) AS degrees_before
FROM walk LEFT JOIN source_degrees ON id = source_degrees.person_id
WHERE hops % 2 = 0
GROUP BY id
