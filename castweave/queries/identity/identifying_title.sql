-- uses: named_links
WITH best AS (
    SELECT person_id, title_id, title AS primary_title
    FROM named_links own LEFT JOIN ratings USING (title_id)
    WHERE title IS NOT NULL AND NOT EXISTS (
        FROM named_links other
        WHERE other.name = own.name AND other.title = own.title AND other.person_id <> own.person_id)
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY coalesce(num_votes, 0) DESC, title_id) = 1)
SELECT person_id, name AS primary_name, count(*) OVER (PARTITION BY name) - 1 AS namesake_count, title_id, primary_title
FROM (SELECT DISTINCT person_id, name FROM named_links WHERE name IS NOT NULL) LEFT JOIN best USING (person_id)
