-- uses: catalog_names, credit_ends, project_credits
SELECT 'unknown_' || kind AS issue, id, count(*) AS credit_rows
FROM credit_ends ANTI JOIN catalog_names USING (kind, id) GROUP BY ALL
UNION ALL
SELECT 'uncredited_' || kind, id, 0 FROM catalog_names ANTI JOIN credit_ends USING (kind, id)
UNION ALL
SELECT 'missing_id', '', unusable
FROM (SELECT count(*) - (SELECT count(*) FROM project_credits) AS unusable FROM credits) WHERE unusable > 0
