-- uses: links
SELECT person_id, count(*) AS title_count, count(num_votes) AS rated_count,
       coalesce(sum(num_votes), 0)::BIGINT AS total_votes,
       sum(average_rating * num_votes)::DOUBLE / sum(num_votes) AS weighted_rating,
       first(title_id ORDER BY average_rating DESC, num_votes DESC, title_id) FILTER (num_votes > 0) AS best_title_id
FROM links LEFT JOIN (FROM ratings WHERE num_votes > 0) USING (title_id)
GROUP BY person_id
