-- uses: catalog_paths, catalog_names
SELECT id, kind, count(*) AS request_count, count(DISTINCT (source_id, target_id)) AS pair_count
FROM (SELECT source_id, target_id, unnest(path[2:-2]) AS id FROM catalog_paths) JOIN catalog_names USING (id)
GROUP BY ALL
