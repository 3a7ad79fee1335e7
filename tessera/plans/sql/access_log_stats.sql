-- Hits and bytes per (ip, user, request) of combined-format lines; a quoted-dash user
-- and unmatched lines go to the all-NULL key, unmatched lines with 0 bytes.
WITH opened AS (
  SELECT line, regexp_extract(line, '^[0-9]+([.][0-9]+)+ [^ ]+ [^ ]+ [[][^] ]+ [-+][0-9]{4}[]] "') AS head
  FROM access_log
), parts AS (
  SELECT head, split_part(substr(line, length(head) + 1), '" ', 1) AS request, line FROM opened
), rest AS (
  SELECT *, substr(line, length(head) + length(request) + 3) AS tail FROM parts
), keyed AS (
  SELECT split_part(head, ' ', 1) AS ip, split_part(head, ' ', 3) AS usr, request, split_part(tail, ' ', 2) AS size,
         head <> '' AND request <> '' AND regexp_matches(tail, '^[0-9]{3} (-|[0-9]+) "[^"]+" "[^"]+"') AS ok
  FROM rest
)
SELECT CASE WHEN ok AND usr <> '"-"' THEN ip END AS ip,
       CASE WHEN ok AND usr <> '"-"' THEN usr END AS "user",
       CASE WHEN ok AND usr <> '"-"' THEN request END AS request,
       count(*) AS n,
       CAST(sum(CASE WHEN ok AND size <> '-' THEN CAST(size AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM keyed
GROUP BY 1, 2, 3
