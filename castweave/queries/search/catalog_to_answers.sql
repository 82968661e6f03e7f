-- uses: catalog_paths
SELECT * REPLACE (array_to_string(path, '>') AS path) FROM catalog_paths
