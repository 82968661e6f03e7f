-- uses: walk_chances, most_credited
WITH RECURSIVE scores(person_id, score, iteration) AS (
    SELECT person_id, 1 / count(*) OVER (), 0 FROM most_credited
    UNION ALL
    SELECT dst, 0.15::DOUBLE / (SELECT count(*) FROM most_credited) + 0.85 * sum(score * chance), iteration + 1
    FROM scores JOIN walk_chances ON src = person_id WHERE iteration < 20 GROUP BY dst, iteration)
SELECT person_id, score FROM scores WHERE iteration = 20
