-- Title, body and url of the JSON boilerplate (field 2, outer quotes removed, doubled quotes undone).
WITH s AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM page_rows
), j AS (
  SELECT file_name, line_no, TRY_CAST(replace(f[2], '"', '') AS BIGINT) AS url_id,
         replace(regexp_replace(f[3], '^"|"$', '', 'g'), '""', '"') AS doc
  FROM s WHERE len(f) = 27
)
SELECT file_name, line_no, url_id,
       CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.title') END AS title,
       CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.body') END AS body,
       CASE WHEN json_valid(doc) THEN json_extract_string(doc, '$.url') END AS page_url
FROM j
