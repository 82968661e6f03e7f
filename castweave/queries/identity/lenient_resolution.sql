-- uses: request_sides, named_links
WITH texts AS (
    SELECT unnest([name, title]) AS text FROM request_sides UNION SELECT unnest([name, title]) FROM named_links),
-- Unicode's two special cases, the dotted capital I and the final sigma, are not part of DuckDB's lower().
lowered AS (
    SELECT text, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS small
    FROM texts),
folds AS (SELECT text, nullif(trim(regexp_replace(small, ' +', ' ', 'g'), ' '), '') AS fold FROM lowered),
loose_links AS (
    SELECT person_id, n.fold AS name, t.fold AS title
    FROM named_links JOIN folds n ON n.text = name JOIN folds t ON t.text = title),
loose_sides AS (
    SELECT request_id, side, n.fold AS name, t.fold AS title
    FROM request_sides JOIN folds n ON n.text = name JOIN folds t ON t.text = title),
matches AS (
    SELECT request_id, side, 1 AS rule, person_id FROM request_sides JOIN named_links USING (name, title)
    UNION SELECT request_id, side, 2, person_id FROM loose_sides JOIN loose_links USING (name, title)
    UNION SELECT request_id, side, 3, person_id
    FROM loose_sides s JOIN loose_links l ON l.name = s.title AND l.title = s.name
    UNION SELECT request_id, side, 4, NULL FROM request_sides)
SELECT request_id, side, ['exact', 'folded', 'swapped', 'none'][rule] AS matched_by,
       count(person_id) AS candidate_count, min(person_id) AS person_id
FROM matches
GROUP BY request_id, side, rule
QUALIFY rule = min(rule) OVER (PARTITION BY request_id, side)
