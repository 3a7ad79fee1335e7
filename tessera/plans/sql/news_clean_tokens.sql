-- Per post, kept tokens in order: no digit, not a stop word, 2+ characters, corpus count 2+.
WITH p AS (
  SELECT path, list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                           lambda x: x <> '' AND NOT regexp_matches(x, '[0-9]') AND length(x) >= 2
                                     AND x NOT IN ('the', 'a', 'an', 'and', 'or', 'but', 'of', 'to', 'in', 'on',
                                                   'for', 'with', 'is', 'are', 'was', 'it', 'this', 'that', 'be',
                                                   'as', 'at', 'by', 'from', 'not', 'have', 'i', 'you', 'we')) AS toks
  FROM posts
),
counts AS (SELECT token FROM (SELECT unnest(toks) AS token FROM p) GROUP BY token HAVING count(*) >= 2),
kept AS (SELECT list(token) AS v FROM counts)
SELECT path, split_part(path, '/', 1) AS label,
       list_filter(toks, lambda x: list_contains(kept.v, x)) AS tokens
FROM p, kept
