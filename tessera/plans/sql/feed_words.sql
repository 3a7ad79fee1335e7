-- Words of each feed line split on single spaces (trailing empty words dropped), with file and arrival.
SELECT file_name, arrived_at,
       unnest(CASE WHEN value = '' THEN ['']
                   WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM feed_lines
