-- Two-token follow lines as (src, dst) text pairs.
WITH t AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9) || chr(13) || chr(10)), '\s+') AS t FROM follows)
SELECT t[1] AS src, t[2] AS dst FROM t WHERE len(t) = 2 AND t[1] <> ''
