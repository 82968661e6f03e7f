-- uses: source_degrees, source_chains
SELECT person_id, degrees, chains::DECIMAL(38, 0) AS chain_count
FROM source_degrees JOIN source_chains ON id = person_id
