-- uses: request_sides, named_links
SELECT request_id, side,
       CASE WHEN count(DISTINCT person_id) = 1 THEN 'resolved' WHEN count(person_id) > 0 THEN 'ambiguous'
            WHEN name IN (SELECT primary_name FROM people) THEN 'wrong_title' ELSE 'unknown_name' END AS status,
       count(DISTINCT person_id) AS candidate_count, min(person_id) AS person_id
FROM request_sides LEFT JOIN named_links USING (name, title)
GROUP BY request_id, side, name
