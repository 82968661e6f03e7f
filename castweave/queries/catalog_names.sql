-- Every title and person, with null for a missing name.
-- uses: project_titles, project_people
SELECT id, 'title' AS kind, name FROM project_titles
UNION ALL
SELECT id, 'person', name FROM project_people
