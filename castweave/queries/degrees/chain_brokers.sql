-- uses: source_degrees, source_chains, source_edges
WITH RECURSIVE shares(id, share, passing) AS (
    SELECT id, 1 / chains::DOUBLE, false FROM source_chains SEMI JOIN source_degrees ON id = person_id
    UNION ALL
    SELECT src, sum(share), true FROM shares JOIN source_edges ON dst = id GROUP BY src)
SELECT person_id, degrees, chains::DOUBLE * coalesce(sum(share) FILTER (passing), 0) AS brokered
FROM shares JOIN source_chains USING (id) JOIN source_degrees ON id = person_id
WHERE degrees > 0
GROUP BY person_id, degrees, chains
