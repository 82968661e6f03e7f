-- uses: source_degrees, source_edges
WITH parents AS (SELECT dst, min(src) AS parent FROM source_edges GROUP BY dst)
SELECT person_id, degrees, title.parent AS via_title_id, person.parent AS via_person_id
FROM people LEFT JOIN source_degrees USING (person_id)
LEFT JOIN parents title ON title.dst = person_id
LEFT JOIN parents person ON person.dst = title.parent
