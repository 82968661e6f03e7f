SELECT person_id AS id, nullif(nullif(primary_name, ''), '\N') AS name FROM people
