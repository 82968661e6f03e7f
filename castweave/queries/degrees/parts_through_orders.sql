WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT DISTINCT l_orderkey AS orderkey, l_partkey AS partkey
    FROM lineitem SEMI JOIN orders ON o_orderkey = l_orderkey SEMI JOIN part ON p_partkey = l_partkey),
walk(partkey, degrees, via) AS (
    SELECT min(partkey), 0::BIGINT, NULL::BIGINT[] FROM ordered HAVING count(*) > 0
    UNION ALL
    SELECT other.partkey, degrees + 1, min([orderkey, own.partkey])
    FROM walk JOIN ordered own ON own.partkey = walk.partkey JOIN ordered other USING (orderkey)
    WHERE degrees < 6 GROUP BY other.partkey, degrees)
SELECT partkey, degrees, via[1] AS via_orderkey, via[2] AS via_partkey FROM walk
QUALIFY degrees = min(degrees) OVER (PARTITION BY partkey)
