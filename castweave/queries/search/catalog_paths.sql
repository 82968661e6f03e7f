-- Each request about the catalog with its two people and its path, by a full search from every source.
-- uses: resolved_requests, link_edges
WITH RECURSIVE search(source_id, target_id, path) USING KEY (source_id, target_id) AS (
    SELECT DISTINCT source_id, source_id, [source_id] FROM resolved_requests WHERE source_id IS NOT NULL
    UNION ALL
    SELECT rim.source_id, dst, list_append(arg_min(rim.path, src), dst)
    FROM search rim JOIN link_edges ON src = rim.target_id
    ANTI JOIN recurring.search seen ON seen.source_id = rim.source_id AND seen.target_id = dst
    WHERE len(rim.path) <= 12
    GROUP BY rim.source_id, dst)
SELECT request_id, source_id, target_id,
       CASE WHEN source_id IS NULL THEN 'unknown_source' WHEN target_id IS NULL THEN 'unknown_target'
            WHEN path IS NULL THEN 'no_path' ELSE 'found' END AS status,
       len(path) // 2 AS degrees, path
FROM resolved_requests LEFT JOIN search USING (source_id, target_id)
