-- uses: links, collaborators
SELECT least(added.person_id, member.person_id) AS person_a, greatest(added.person_id, member.person_id) AS person_b,
       change_id, changed_at, title_id
FROM credit_changes added JOIN links member USING (title_id)
ANTI JOIN collaborators ON src = added.person_id AND dst = member.person_id
WHERE change_kind = 'add' AND added.person_id IN (SELECT person_id FROM people) AND added.person_id <> member.person_id
QUALIFY row_number() OVER (PARTITION BY person_a, person_b ORDER BY changed_at, change_id) = 1
