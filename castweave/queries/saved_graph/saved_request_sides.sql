-- Two rows per request about the saved graph.
SELECT request_id, 'source' AS side, source_name AS name, source_title AS title FROM adjacency_requests
UNION ALL
SELECT request_id, 'target', target_name, target_title FROM adjacency_requests
