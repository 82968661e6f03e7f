WITH split AS (
    SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(line_text, chr(9))] AS fields,
           CASE file_kind WHEN 'titles' THEN 9 WHEN 'credits' THEN 6 WHEN 'people' THEN 6
                 WHEN 'ratings' THEN 3 END AS width
    FROM dump_lines)
SELECT line_id,
       CASE WHEN width IS NULL THEN 'unknown_kind'
            WHEN line_no = 1 THEN 'header'
            WHEN len(fields) < width THEN 'short'
            WHEN fields[1] IS NULL OR (file_kind = 'credits' AND fields[3] IS NULL) THEN 'no_id'
            ELSE 'ok' END AS status,
       len(fields) AS field_count,
       if(status = 'ok', fields[1], NULL) AS record_id,
       if(status = 'ok', fields[1:width], NULL) AS field_values
FROM split
