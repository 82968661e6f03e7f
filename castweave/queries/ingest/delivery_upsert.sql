-- uses: tsv_scan
WITH raw AS (
    SELECT 'titles' AS file_kind, title_id AS id, list_value(*COLUMNS(*)) AS fields FROM titles
    UNION ALL
    SELECT 'people', person_id, list_value(*COLUMNS(*)) FROM people),
kept AS (SELECT file_kind, id, [nullif(nullif(field, ''), '\N') FOR field IN fields] AS before FROM raw),
winners AS (
    SELECT file_kind, record_id AS id, field_values AS after, line_id
    FROM tsv_scan JOIN dump_lines USING (line_id)
    WHERE status = 'ok' AND file_kind IN ('titles', 'people')
    QUALIFY row_number() OVER (PARTITION BY file_kind, record_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT file_kind, id,
       CASE WHEN after IS NULL THEN 'kept'
            WHEN before IS NULL THEN 'inserted'
            WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       coalesce(after, before)[if(file_kind = 'titles', 3, 2)] AS name, line_id
FROM kept FULL JOIN winners USING (file_kind, id)
