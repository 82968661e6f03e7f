-- uses: title_adjacency_build, person_adjacency_build
SELECT line AS line_text FROM title_adjacency_build
UNION ALL
SELECT line FROM person_adjacency_build
