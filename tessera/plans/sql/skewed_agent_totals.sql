-- Lines, distinct files and characters per raw agent over lines with at least 9 fields.
WITH s AS (
  SELECT file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM ad_log
)
SELECT f[9] AS agent, count(*) AS lines, count(DISTINCT file_name) AS files,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM s
WHERE len(f) >= 9
GROUP BY f[9]
