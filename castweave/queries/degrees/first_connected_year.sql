-- uses: costars
WITH RECURSIVE walk(person_id, latest, degrees) AS (
    SELECT 'nx0000002', 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT dst, min(greatest(latest, year)), degrees + 1 FROM walk JOIN costars ON src = person_id
    WHERE degrees < 6 AND year IS NOT NULL GROUP BY dst, degrees)
SELECT person_id, min(latest) AS first_year, first(degrees ORDER BY latest, degrees) AS degrees_then,
       min(degrees) AS degrees_now
FROM walk WHERE person_id <> 'nx0000002'
GROUP BY person_id
