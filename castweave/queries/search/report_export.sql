-- uses: path_report
SELECT regexp_replace(source_name || '_' || target_name || '.txt', '[ \t\n\v\f\r]', '', 'g') AS report_name,
       min(request_id) AS request_id, arg_min(report, request_id) AS report
FROM path_report JOIN adjacency_requests USING (request_id)
GROUP BY report_name
