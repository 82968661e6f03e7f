-- The linked people, placed by their number of titles.
-- uses: links
SELECT person_id, count(*) AS title_count, row_number() OVER (ORDER BY count(*) DESC, person_id) AS place
FROM links GROUP BY person_id
