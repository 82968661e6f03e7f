-- uses: request_sides, named_links
WITH compared AS (
    SELECT DISTINCT request_id, side, person_id, asked.name AS typed, pool.name AS suggested_name
    FROM (FROM request_sides ANTI JOIN named_links USING (name, title)) asked JOIN named_links pool USING (title))
SELECT request_id, side, person_id, suggested_name FROM compared
WHERE list_bool_or([
    left(typed, same) = left(suggested_name, same)
    AND (substr(typed, same + 2) IN (substr(suggested_name, same + 1), substr(suggested_name, same + 2))
         OR substr(typed, same + 1) = substr(suggested_name, same + 2))
    FOR same IN range(length(typed) + 1)])
