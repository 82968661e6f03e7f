-- Per pair, the latest usable change.
SELECT title_id, person_id, change_id, changed_at, change_kind = 'add' AS present
FROM credit_changes
WHERE title_id NOT IN ('', '\N') AND person_id NOT IN ('', '\N') AND change_kind IN ('add', 'remove')
QUALIFY row_number() OVER (PARTITION BY title_id, person_id ORDER BY changed_at DESC, change_id DESC) = 1
