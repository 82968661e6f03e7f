WITH changes AS (
    SELECT DISTINCT change_id, changed_at, logged_at,
           if(title_id NOT IN ('', '\N') AND person_id NOT IN ('', '\N') AND change_kind IN ('add', 'remove'),
              change_kind, 'unusable') AS kind
    FROM credit_changes)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes,
       count(*) FILTER (kind = 'unusable') AS unusable,
       count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS late
FROM changes
GROUP BY ALL
