-- uses: catalog_names, credit_ends
SELECT id, kind, name, count(*) AS entry_count, count(DISTINCT other) AS neighbour_count,
       count(DISTINCT other) FILTER (NOT other_exists) AS dead_end_count
FROM catalog_names JOIN credit_ends USING (kind, id)
GROUP BY ALL
