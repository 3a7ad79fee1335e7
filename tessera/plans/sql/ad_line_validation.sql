-- Field count of each ad line split on tabs with trailing empty fields dropped,
-- and the first reason, if any, that rejects it.
WITH s AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM ad_log
)
SELECT file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       (line <> '' AND len(f) = 12 AND length(f[1]) >= 19) AS valid,
       CASE WHEN line = '' THEN 'empty'
            WHEN len(f) <> 12 THEN 'field_count'
            WHEN length(f[1]) < 19 THEN 'short_time' END AS reason
FROM s
