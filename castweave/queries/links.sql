-- The distinct credited pairs whose title and person both exist.
SELECT DISTINCT title_id, person_id
FROM credits SEMI JOIN titles USING (title_id) SEMI JOIN people USING (person_id)
