-- One degree: two different people and a title that they share, with its year if known.
-- uses: links
SELECT a.person_id AS src, title_id, b.person_id AS dst,
       CASE WHEN regexp_full_match(start_year, '[0-9]{4}') THEN start_year::BIGINT END AS year
FROM links a JOIN links b USING (title_id) JOIN titles USING (title_id)
WHERE a.person_id <> b.person_id
