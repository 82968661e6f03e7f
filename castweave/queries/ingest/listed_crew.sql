-- One row per entry of a director or writer list.
SELECT title_id, unnest(string_split(directors, ',')) AS person_id, 'director' AS origin FROM title_crews
UNION ALL
SELECT title_id, unnest(string_split(writers, ',')), 'writer' FROM title_crews
