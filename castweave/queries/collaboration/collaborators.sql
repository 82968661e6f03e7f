-- Every two collaborators, in both directions.
-- uses: costars
SELECT src, dst, count(*) AS shared_titles FROM costars GROUP BY ALL
