-- Everybody within six degrees of the usual source.
-- uses: source_hops
SELECT id AS person_id, hops // 2 AS degrees FROM source_hops WHERE hops % 2 = 0 AND hops <= 12
