-- uses: source_edges, source_chains
WITH RECURSIVE onward(id, chains) AS (
    SELECT 'nx0000016', 1::HUGEINT
    UNION ALL
    SELECT src, sum(chains) FROM onward JOIN source_edges ON dst = id GROUP BY src)
SELECT src AS from_id, dst AS to_id, hop, (source_chains.chains * onward.chains)::DECIMAL(38, 0) AS chain_count
FROM source_edges JOIN source_chains ON source_chains.id = src JOIN onward ON onward.id = dst
