-- uses: collaborators, most_credited
SELECT src AS person_id, row_number() OVER (PARTITION BY src ORDER BY shared_titles DESC, dst) AS place,
       dst AS collaborator_id, shared_titles, shared_titles / title_count AS share
FROM collaborators JOIN (SELECT person_id AS src, title_count FROM most_credited) USING (src)
QUALIFY place <= 3
