-- uses: project_people, titles_by_person
SELECT id, name, title_ids AS associations FROM project_people JOIN titles_by_person ON id = person_id
