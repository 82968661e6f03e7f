-- uses: project_credits, deciding_changes
SELECT title_id, person_id, change_id, changed_at
FROM (SELECT DISTINCT * FROM project_credits) FULL JOIN deciding_changes USING (title_id, person_id)
WHERE coalesce(present, true)
