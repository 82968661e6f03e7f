-- Each usable credit as seen from its title and from its person.
-- uses: project_credits
SELECT 'title' AS kind, title_id AS id, person_id AS other, person_id IN (SELECT person_id FROM people) AS other_exists
FROM project_credits
UNION ALL
SELECT 'person', person_id, title_id, title_id IN (SELECT title_id FROM titles) FROM project_credits
