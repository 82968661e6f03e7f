-- uses: source_hops
SELECT degrees, count(*) AS people_count, count(*) / (SELECT count(*) FROM people) AS share,
       (sum(if(degrees >= 0, count(*), NULL)) OVER (ORDER BY degrees))::BIGINT AS within_count
FROM (SELECT coalesce(hops // 2, -1) AS degrees FROM people LEFT JOIN source_hops ON id = person_id)
GROUP BY degrees
