-- Token counts after each cleaning stage of lower-cased post text.
WITH t AS (SELECT lower(text) AS t FROM posts),
space AS (
  SELECT unnest(CASE WHEN t = '' THEN ['']
                     WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(t, ' '), ' ') END) AS token
  FROM t
),
nonword AS (
  SELECT unnest(list_filter(regexp_split_to_array(t, '[^A-Za-z0-9_]+'), lambda x: x <> '')) AS token FROM t
),
nw AS (SELECT token, count(*) AS n FROM nonword GROUP BY token),
nodigit AS (SELECT * FROM nw WHERE NOT regexp_matches(token, '[0-9]')),
nostop AS (
  SELECT * FROM nodigit
  WHERE token NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'of', 'to', 'in', 'on', 'for', 'with', 'is', 'are',
                      'was', 'it', 'this', 'that', 'be', 'as', 'at', 'by', 'from', 'not', 'have', 'i', 'you', 'we')
),
minlen AS (SELECT * FROM nostop WHERE length(token) >= 2)
SELECT 'space' AS stage, token, count(*) AS n FROM space GROUP BY token
UNION ALL SELECT 'nonword', token, n FROM nw
UNION ALL SELECT 'nodigit', token, n FROM nodigit
UNION ALL SELECT 'nostop', token, n FROM nostop
UNION ALL SELECT 'minlen', token, n FROM minlen
UNION ALL SELECT 'mincount', token, n FROM minlen WHERE n >= 2
