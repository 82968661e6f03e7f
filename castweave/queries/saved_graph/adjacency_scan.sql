WITH checked AS (
    SELECT line_id, string_split(line_text, chr(9)) AS written,
           CASE WHEN len(written) < 3 THEN 'short'
                WHEN written[1] IN ('', '\N') THEN 'no_id'
                WHEN written[3] NOT LIKE '[%]' THEN 'bad_list'
                ELSE 'ok' END AS status,
           if(status = 'ok', written, NULL) AS fields
    FROM adjacency_lines)
SELECT line_id, status, fields[1] AS id, nullif(nullif(fields[2], ''), '\N') AS name,
       CASE left(fields[1], 1) WHEN 'n' THEN 'person' WHEN 't' THEN 'title' END AS kind,
       [entry FOR entry IN string_split(fields[3][2:-2], ', ') IF entry <> ''] AS associations
FROM checked
