-- uses: merge_vertices, saved_request_sides
SELECT id, kind, name, len(associations) AS entry_count, count(*) OVER (PARTITION BY name) AS namesake_count,
       times_asked
FROM merge_vertices JOIN (SELECT name, count(*) AS times_asked FROM saved_request_sides GROUP BY ALL) USING (name)
