-- Two casts of four or more that are this similar share somebody besides the most credited person.
-- uses: links, most_credited
WITH casts AS (SELECT title_id, list(person_id) AS members FROM links GROUP BY ALL HAVING count(*) >= 4),
roles AS (FROM links SEMI JOIN casts USING (title_id) SEMI JOIN (FROM most_credited WHERE place > 1) USING (person_id)),
candidates AS (
    SELECT a.title_id AS title_a, b.title_id AS title_b FROM roles a JOIN roles b USING (person_id)
    WHERE a.title_id < b.title_id GROUP BY ALL HAVING count(*) >= 3)
SELECT title_a, title_b, len(list_intersect(a.members, b.members)) AS shared_people,
       shared_people / (len(a.members) + len(b.members) - shared_people) AS similarity
FROM candidates LEFT JOIN casts a ON a.title_id = title_a LEFT JOIN casts b ON b.title_id = title_b
WHERE similarity >= 0.8
