-- uses: merge_vertices
WITH recovered AS (
    SELECT person_id, list(id ORDER BY id) AS title_ids
    FROM (SELECT id, unnest(associations) AS person_id FROM merge_vertices WHERE kind = 'title') GROUP BY ALL)
SELECT person_id, name, title_ids,
       list_sort(list_distinct(associations)) = list_sort(list_distinct(title_ids)) AS agrees
FROM recovered LEFT JOIN merge_vertices ON id = person_id
