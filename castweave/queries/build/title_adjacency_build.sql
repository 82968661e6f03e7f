-- uses: title_adjacency
SELECT id AS title_id, len(associations) AS entry_count,
       concat_ws(chr(9), id, coalesce(name, '\N'), '[' || array_to_string(associations, ', ') || ']') AS line
FROM title_adjacency
