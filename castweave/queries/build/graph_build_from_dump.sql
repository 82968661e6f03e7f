-- uses: tsv_scan
WITH accepted AS (
    SELECT file_kind, field_values AS fields FROM tsv_scan JOIN dump_lines USING (line_id) WHERE status = 'ok'),
named AS (
    SELECT if(file_kind = 'titles', 'title', 'person') AS kind, fields[1] AS id,
           fields[if(file_kind = 'titles', 3, 2)] AS name
    FROM accepted WHERE file_kind IN ('titles', 'people')
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY length(name) DESC NULLS LAST, name DESC) = 1),
entries AS (
    SELECT 'title' AS kind, fields[1] AS id, fields[3] AS entry FROM accepted WHERE file_kind = 'credits'
    UNION ALL
    SELECT 'person', fields[3], fields[1] FROM accepted WHERE file_kind = 'credits')
SELECT kind, id, name, list(entry ORDER BY entry) AS associations FROM named JOIN entries USING (kind, id) GROUP BY ALL
