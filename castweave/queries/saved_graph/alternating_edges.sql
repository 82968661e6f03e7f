-- The listed edges between a person vertex and a title vertex.
-- uses: explode_associations
SELECT src, dst FROM explode_associations WHERE NOT dead_end AND left(src, 1) || left(dst, 1) IN ('nt', 'tn')
