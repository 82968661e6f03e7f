-- uses: resolved_requests, collaborators
WITH circles AS (SELECT src, list(dst) AS circle FROM collaborators GROUP BY src)
SELECT request_id, source_id, target_id, coalesce(shared_titles, 0) AS shared_titles,
       coalesce(len(list_intersect(a.circle, b.circle)), 0) AS mutual_count,
       list_min(list_intersect(a.circle, b.circle)) AS first_mutual_id
FROM resolved_requests
LEFT JOIN collaborators together ON together.src = source_id AND together.dst = target_id
LEFT JOIN circles a ON a.src = source_id
LEFT JOIN circles b ON b.src = target_id
WHERE source_id <> target_id
