-- uses: collaborators
WITH sizes AS (SELECT src AS person_id, count(*) AS collaborator_count FROM collaborators GROUP BY src),
upward AS MATERIALIZED (
    SELECT src, dst FROM collaborators JOIN sizes a ON a.person_id = src JOIN sizes b ON b.person_id = dst
    GROUP BY src, dst HAVING (min(a.collaborator_count), src) < (min(b.collaborator_count), dst)),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM upward a JOIN upward b ON b.src = a.dst SEMI JOIN upward c ON c.src = a.src AND c.dst = b.dst)
SELECT person_id, collaborator_count, count(corner) AS triangles,
       count(corner) / nullif(collaborator_count * (collaborator_count - 1) / 2, 0) AS clustering
FROM sizes LEFT JOIN corners ON corner = person_id
GROUP BY person_id, collaborator_count
