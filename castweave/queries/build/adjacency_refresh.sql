-- uses: catalog_names, project_credits, stream_credit_upsert
WITH pairs AS (
    SELECT title_id, person_id, bool_or(NOT later) AS before, bool_or(later) AS after
    FROM (SELECT *, false AS later FROM project_credits
          UNION ALL SELECT title_id, person_id, true FROM stream_credit_upsert)
    GROUP BY ALL),
ends AS (
    SELECT 'title' AS kind, title_id AS id, before, after FROM pairs
    UNION ALL
    SELECT 'person', person_id, before, after FROM pairs)
SELECT id, kind,
       CASE WHEN NOT bool_or(before) THEN 'created' WHEN NOT bool_or(after) THEN 'deleted'
             ELSE 'updated' END AS outcome,
       count(*) FILTER (NOT before) AS added, count(*) FILTER (NOT after) AS removed,
       count(*) FILTER (after) AS neighbour_count
FROM ends SEMI JOIN catalog_names USING (kind, id)
GROUP BY id, kind
HAVING added + removed > 0
