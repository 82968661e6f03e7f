-- uses: catalog_names, link_edges
SELECT kind, list_size, count(*) AS vertex_count,
       (sum(count(*)) OVER (PARTITION BY kind ORDER BY list_size DESC))::BIGINT AS at_least_count
FROM (SELECT kind, id, count(dst) AS list_size FROM catalog_names LEFT JOIN link_edges ON src = id GROUP BY ALL)
GROUP BY kind, list_size
