-- Stable 20-character id and hit count of every distinct agent (field 8) of valid ad lines.
WITH s AS (
  SELECT line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM ad_log
)
SELECT f[9] AS agent,
       left(regexp_replace(to_base64(unhex(sha1(f[9]))), '[/+_-]', '', 'g'), 20) AS agent_id,
       count(*) AS hits
FROM s
WHERE line <> '' AND len(f) = 12 AND length(f[1]) >= 19
GROUP BY f[9]
