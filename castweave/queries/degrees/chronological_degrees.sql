-- uses: costars
WITH RECURSIVE walk(person_id, arrival, degrees) AS (
    SELECT 'nx0000002', 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT dst, min(year), degrees + 1 FROM walk JOIN costars ON src = person_id
    WHERE degrees < 6 AND year >= arrival GROUP BY dst, degrees)
SELECT person_id, min(degrees) AS degrees, min(arrival) AS earliest_year
FROM walk WHERE person_id <> 'nx0000002'
GROUP BY person_id
