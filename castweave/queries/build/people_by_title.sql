-- uses: project_credits
SELECT title_id, list(person_id ORDER BY person_id) AS person_ids FROM project_credits GROUP BY ALL
