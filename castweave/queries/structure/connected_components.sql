-- uses: link_edges
WITH RECURSIVE labels(id, component_id) USING KEY (id) AS (
    SELECT person_id, person_id FROM people
    UNION ALL
    SELECT dst, min(offer.component_id)
    FROM labels offer JOIN link_edges ON src = offer.id LEFT JOIN recurring.labels known ON known.id = dst
    WHERE known.id IS NULL OR offer.component_id < known.component_id
    GROUP BY dst)
SELECT id AS person_id, component_id, count(*) FILTER (id LIKE 'n%') OVER component AS component_people,
       count(*) FILTER (id LIKE 't%') OVER component AS component_titles
FROM labels
WINDOW component AS (PARTITION BY component_id)
QUALIFY id LIKE 'n%'
