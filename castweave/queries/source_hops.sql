-- The fewest hops from the usual source to each vertex, without a limit.
-- uses: link_edges
WITH RECURSIVE search(id, hops) USING KEY (id) AS (
    SELECT person_id, 0::BIGINT FROM people WHERE person_id = 'nx0000002'
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM search JOIN link_edges ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.search))
SELECT * FROM search
