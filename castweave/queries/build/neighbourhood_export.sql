-- uses: source_hops, link_edges
WITH inside AS (FROM source_hops WHERE hops <= 4)
SELECT id, if(hops % 2 = 0, 'person', 'title') AS kind, hops, count(*) AS entry_count
FROM inside JOIN link_edges ON src = id
WHERE dst IN (SELECT id FROM inside)
GROUP BY ALL
