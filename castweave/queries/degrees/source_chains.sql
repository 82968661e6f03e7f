-- The number of shortest chains from the usual source to each vertex within twelve hops.
-- uses: source_edges
WITH RECURSIVE counted(id, chains) AS (
    SELECT person_id, 1::HUGEINT FROM people WHERE person_id = 'nx0000002'
    UNION ALL
    SELECT dst, sum(chains) FROM counted JOIN source_edges ON src = id GROUP BY dst)
SELECT * FROM counted
