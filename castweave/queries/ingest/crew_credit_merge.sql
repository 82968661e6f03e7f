-- uses: listed_crew
SELECT title_id, person_id, count(*) FILTER (origin = 'credit') AS credit_rows,
       bool_or(origin = 'director') AS listed_director, bool_or(origin = 'writer') AS listed_writer
FROM (FROM listed_crew UNION ALL SELECT title_id, person_id, 'credit' FROM credits)
WHERE title_id NOT IN ('', '\N') AND person_id NOT IN ('', '\N')
GROUP BY ALL
