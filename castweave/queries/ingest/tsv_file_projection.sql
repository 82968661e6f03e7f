SELECT 'ratings' AS table_name, title_id AS record_id, [title_id, coalesce(average_rating::VARCHAR, '\N')] AS kept
FROM ratings
UNION ALL
SELECT 'title_crews', title_id, [coalesce(directors, '\N')] FROM title_crews
