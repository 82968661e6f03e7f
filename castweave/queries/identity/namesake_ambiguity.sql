-- uses: named_links
SELECT name AS primary_name, title AS primary_title, count(DISTINCT person_id) AS candidate_count,
       count(DISTINCT title_id) AS title_count, min(person_id) AS chosen_id
FROM named_links WHERE name IS NOT NULL AND title IS NOT NULL
GROUP BY name, title
HAVING candidate_count > 1
