-- uses: catalog_paths
SELECT * EXCLUDE (path) FROM catalog_paths
