-- Two rows per request about the catalog, with null for missing text.
SELECT request_id, side, nullif(nullif(name, ''), '\N') AS name, nullif(nullif(title, ''), '\N') AS title
FROM (SELECT request_id, 'source' AS side, source_name AS name, source_title AS title FROM requests
      UNION ALL
      SELECT request_id, 'target', target_name, target_title FROM requests)
