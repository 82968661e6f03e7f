-- uses: adjacency_scan
SELECT id, kind, first(name ORDER BY length(name) DESC NULLS LAST, name DESC) AS name,
       first(associations ORDER BY len(associations) DESC, associations DESC) AS associations, count(*) AS line_count
FROM adjacency_scan WHERE status = 'ok'
GROUP BY id, kind
