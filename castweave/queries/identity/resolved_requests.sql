-- Each request about the catalog with its two people.
-- uses: resolve_person
SELECT request_id, min(person_id) FILTER (side = 'source') AS source_id,
       min(person_id) FILTER (side = 'target') AS target_id
FROM resolve_person GROUP BY ALL
