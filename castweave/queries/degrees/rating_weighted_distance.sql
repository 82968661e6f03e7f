-- uses: costars
WITH RECURSIVE walk(person_id, cost, degrees) AS (
    SELECT person_id, 0::DECIMAL(4, 1), 0::BIGINT FROM people WHERE person_id = 'nx0000002'
    UNION ALL
    SELECT dst, min(cost + if(average_rating BETWEEN 1 AND 10, 11 - average_rating, 10)), degrees + 1
    FROM walk JOIN costars ON src = person_id LEFT JOIN ratings USING (title_id)
    WHERE degrees < 6 GROUP BY dst, degrees)
SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY cost, degrees) = 1
