-- The edges on shortest chains of up to six titles from the usual source, with the hop that they make.
-- uses: link_edges, source_hops
SELECT src, dst, any_value(far.hops) AS hop
FROM link_edges JOIN source_hops near ON near.id = src JOIN source_hops far ON far.id = dst
GROUP BY src, dst
HAVING hop = any_value(near.hops) + 1 AND hop <= 12
