SELECT title_id AS id, nullif(nullif(primary_title, ''), '\N') AS name FROM titles
