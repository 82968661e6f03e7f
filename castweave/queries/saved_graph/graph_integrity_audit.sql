-- uses: merge_vertices, explode_associations
WITH amounts AS (
    SELECT src AS id, if(dead_end, 'dead_end', 'one_way') AS defect, count(*) AS amount
    FROM explode_associations ANTI JOIN (SELECT dst AS src, src AS dst FROM explode_associations) USING (src, dst)
    GROUP BY ALL
    UNION ALL SELECT id, 'repeated_entry', len(associations) - len(list_distinct(associations)) FROM merge_vertices
    UNION ALL SELECT id, 'repeated_line', line_count - 1 FROM merge_vertices
    UNION ALL SELECT id, 'empty_list', 1 FROM merge_vertices WHERE len(associations) = 0
    UNION ALL SELECT id, 'no_name', 1 FROM merge_vertices WHERE name IS NULL)
SELECT * FROM amounts WHERE amount > 0
