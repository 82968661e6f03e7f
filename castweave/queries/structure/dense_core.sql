-- uses: link_edges, catalog_names
WITH RECURSIVE gone(id) USING KEY (id) AS (
    SELECT src FROM link_edges GROUP BY src HAVING count(*) < 3
    UNION ALL
    SELECT src FROM link_edges
    WHERE src IN (SELECT dst FROM gone JOIN link_edges ON src = id) AND src NOT IN (SELECT id FROM recurring.gone)
    GROUP BY src HAVING count(*) FILTER (dst NOT IN (SELECT id FROM recurring.gone)) < 3)
SELECT id, kind, count(*) FILTER (dst NOT IN (SELECT id FROM gone)) AS core_links, count(*) AS all_links
FROM catalog_names ANTI JOIN gone USING (id) JOIN link_edges ON src = id
GROUP BY id, kind
