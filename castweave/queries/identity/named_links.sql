-- The links with the names of both ends.
-- uses: links, project_titles, project_people
SELECT person_id, person.name, title_id, title.name AS title
FROM links JOIN project_people person ON person.id = person_id JOIN project_titles title ON title.id = title_id
