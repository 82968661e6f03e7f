-- uses: merge_vertices, person_candidates
SELECT id, kind, name, associations FROM merge_vertices
WHERE id IN (SELECT min(person_id) FROM person_candidates GROUP BY request_id, side)
