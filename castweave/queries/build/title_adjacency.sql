-- uses: project_titles, people_by_title
SELECT id, name, person_ids AS associations FROM project_titles JOIN people_by_title ON id = title_id
