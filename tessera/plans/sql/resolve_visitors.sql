-- Best visitor identity per valid ad line: the first present device-id key by
-- priority (last duplicate wins, macros are NULL), else cookie, else address#agent.
WITH s AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM ad_log
), v AS (
  SELECT * FROM s WHERE line <> '' AND len(f) = 12 AND length(f[1]) >= 19
), p AS (
  SELECT file_name, line_no, f,
         list_filter(
           list_transform(
             list_filter(
               list_transform(regexp_split_to_array(f[6] || ',' || f[7], '[,&]'),
                              lambda x: list_filter(string_split(x, '='), lambda t: t <> '')),
               lambda a: len(a) = 2),
             lambda a: {'r': coalesce(list_position(['m2', 'm1c', 'm1a', 'm9b', 'm9', 'm2a', 'uuid', 'm1', 'm3', 'm1b', 'm9c', 'mo'], a[1]), 0),
                        'k': a[1],
                        'v': CASE WHEN starts_with(a[2], '__') AND ends_with(a[2], '__') THEN NULL ELSE a[2] END}),
           lambda y: y.r > 0) AS ranked
  FROM v
), b AS (
  SELECT *, list_min(list_transform(ranked, lambda x: x.r)) AS best FROM p
), c AS (
  SELECT file_name, line_no, f,
         CASE WHEN best IS NULL THEN NULL ELSE list_filter(ranked, lambda x: x.r = best)[-1] END AS chosen
  FROM b
), d AS (
  SELECT *, (chosen IS NULL OR chosen.v IS NULL OR regexp_matches(chosen.v, '^\s*$')) AS blank FROM c
)
SELECT file_name, line_no,
       CASE WHEN NOT blank THEN chosen.v WHEN f[11] <> '' THEN f[11] ELSE f[3] || '#' || f[9] END AS visitor_key,
       CASE WHEN NOT blank THEN chosen.k WHEN f[11] <> '' THEN 'cookie' ELSE 'address_agent' END AS key_source
FROM d
