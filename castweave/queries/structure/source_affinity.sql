-- uses: walk_chances
WITH RECURSIVE scores(person_id, score, iteration) AS (
    SELECT 'nx0000002', 1::DOUBLE, 0
    UNION ALL
    SELECT dst, if(dst = 'nx0000002', 0.15, 0) + 0.85 * sum(score * chance), iteration + 1
    FROM scores JOIN walk_chances ON src = person_id WHERE iteration < 20 GROUP BY dst, iteration)
SELECT person_id, score FROM scores WHERE iteration = 20
