SELECT title_id, person_id FROM credits WHERE title_id NOT IN ('', '\N') AND person_id NOT IN ('', '\N')
