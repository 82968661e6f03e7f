-- uses: tsv_scan
SELECT file_name, file_kind, count(*) FILTER (line_no = 1) AS header_lines,
       count(*) FILTER (status = 'ok') AS accepted_lines,
       count(*) FILTER (line_no <> 1 AND status <> 'ok') AS rejected_lines, max(delivered_at) AS delivered_at
FROM tsv_scan JOIN dump_lines USING (line_id)
GROUP BY file_name, file_kind
