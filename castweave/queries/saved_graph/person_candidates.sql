-- uses: explode_associations, saved_request_sides
SELECT request_id, side, src AS person_id, count(*) AS title_count, min(dst) AS title_id
FROM saved_request_sides JOIN explode_associations ON src_name = name AND dst_name = title
WHERE src LIKE 'n%' AND dst LIKE 't%'
GROUP BY ALL
