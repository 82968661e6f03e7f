SELECT asked_on, row_number() OVER (PARTITION BY asked_on ORDER BY count(*) DESC, target_name) AS place, target_name,
       count(*) AS request_count
FROM (SELECT timezone('UTC', asked_at)::DATE AS asked_on, target_name FROM requests WHERE target_name NOT IN ('', '\N'))
GROUP BY asked_on, target_name
QUALIFY place <= 10
