-- uses: most_credited, link_edges
WITH RECURSIVE walk(person_id, id, hops) AS (
    SELECT person_id, person_id, 0 FROM most_credited WHERE place <= 20
    UNION
    SELECT person_id, dst, hops + 1 FROM walk JOIN link_edges ON src = id WHERE hops < 12),
apart AS (SELECT person_id, id, nullif(min(hops) // 2, 0) AS degrees FROM walk WHERE hops % 2 = 0 GROUP BY ALL)
SELECT person_id, title_count, count(degrees) AS reached, avg(degrees) AS mean_degrees,
       coalesce(sum(1 / degrees), 0) AS closeness
FROM apart JOIN most_credited USING (person_id)
GROUP BY ALL
