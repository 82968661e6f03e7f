-- uses: collaborators, most_credited, project_people
SELECT row_number() OVER (ORDER BY count(dst) DESC, person_id) AS place, person_id, name,
       count(dst) AS collaborator_count, title_count
FROM (SELECT person_id, title_count FROM most_credited)
JOIN project_people ON id = person_id LEFT JOIN collaborators ON src = person_id
GROUP BY person_id, name, title_count
QUALIFY place <= 100
