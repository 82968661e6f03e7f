WITH RECURSIVE roles AS MATERIALIZED (
    SELECT DISTINCT title_id, person_id FROM credits JOIN titles USING (title_id) SEMI JOIN people USING (person_id)
    WHERE category IN ('actor', 'actress') AND title_type = 'movie'),
walk(person_id, degrees, via_title_id) AS (
    SELECT person_id, 0::BIGINT, NULL::VARCHAR FROM people WHERE person_id = 'nx0000002'
    UNION ALL
    SELECT other.person_id, degrees + 1, min(title_id)
    FROM walk JOIN roles own ON own.person_id = walk.person_id JOIN roles other USING (title_id)
    WHERE degrees < 6 GROUP BY other.person_id, degrees)
SELECT * FROM walk QUALIFY degrees = min(degrees) OVER (PARTITION BY person_id)
