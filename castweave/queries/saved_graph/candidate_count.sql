-- uses: saved_request_sides, person_candidates
SELECT request_id, side, count(person_id) AS candidate_count
FROM saved_request_sides LEFT JOIN person_candidates USING (request_id, side)
GROUP BY ALL
