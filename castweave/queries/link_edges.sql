-- Each link in both directions.
-- uses: links
SELECT person_id AS src, title_id AS dst FROM links
UNION ALL
SELECT title_id, person_id FROM links
