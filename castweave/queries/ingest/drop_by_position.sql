WITH split AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM dump_lines WHERE line_no <> 1)
SELECT line_id, file_kind, fields[1] AS record_id, fields[first_kept:last_kept] || fields[width + 1:] AS kept
FROM split
JOIN (VALUES ('titles', 9, 3, 3), ('credits', 6, 3, 3), ('people', 6, 2, 2), ('ratings', 3, 1, 2))
    AS layouts(file_kind, width, first_kept, last_kept) USING (file_kind)
WHERE len(fields) >= width
