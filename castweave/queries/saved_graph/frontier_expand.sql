-- uses: explode_associations, vertex_by_id
SELECT dst AS id, min(src) AS parent_id, count(*) AS parent_count FROM explode_associations
WHERE src IN (SELECT id FROM vertex_by_id) AND dst NOT IN (SELECT id FROM vertex_by_id)
GROUP BY dst
