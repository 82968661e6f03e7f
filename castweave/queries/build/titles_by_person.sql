-- uses: project_credits
SELECT person_id, list(title_id ORDER BY title_id) AS title_ids FROM project_credits GROUP BY ALL
