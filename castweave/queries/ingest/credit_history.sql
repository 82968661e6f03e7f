WITH events AS (
    SELECT DISTINCT title_id, person_id, NULL AS changed_at, NULL AS change_id, true AS present FROM credits
    UNION ALL
    SELECT title_id, person_id, changed_at, max(change_id), arg_max(change_kind = 'add', change_id)
    FROM credit_changes WHERE change_kind IN ('add', 'remove')
    GROUP BY title_id, person_id, changed_at),
turns AS (
    SELECT * FROM events
    WHERE title_id NOT IN ('', '\N') AND person_id NOT IN ('', '\N')
    QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY title_id, person_id ORDER BY changed_at NULLS FIRST))
SELECT title_id, person_id, (row_number() OVER pair + 1) // 2 AS period,
       changed_at AS valid_from, lead(changed_at) OVER pair AS valid_to,
       change_id AS opened_by, lead(change_id) OVER pair AS closed_by
FROM turns
WINDOW pair AS (PARTITION BY title_id, person_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
