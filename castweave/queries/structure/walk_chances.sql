-- The chance of going from one person to another, or the same, by way of a random title of theirs.
-- uses: links
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS career, count(*) OVER (PARTITION BY title_id) AS cast_size
    FROM links)
SELECT a.person_id AS src, b.person_id AS dst, sum(1 / a.career / a.cast_size) AS chance
FROM sized a JOIN links b USING (title_id)
GROUP BY ALL
