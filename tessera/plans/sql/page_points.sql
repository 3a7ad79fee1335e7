-- Page rows with 27 tab-separated fields (quotes removed) parsed into label and 22 features, '?' as 0.
WITH s AS (
  SELECT list_transform(
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, chr(9)), chr(9)) END,
           lambda x: replace(x, '"', '')) AS f
  FROM page_rows
), p AS (
  SELECT f, TRY_CAST(f[2] AS BIGINT) AS url_id, f[4] AS category, TRY_CAST(f[-1] AS INTEGER) AS label,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0::DOUBLE ELSE TRY_CAST(x AS DOUBLE) END) AS features
  FROM s
)
SELECT url_id, category, label, features,
       list_transform(features, lambda x: greatest(x, 0.0::DOUBLE)) AS features_nonneg
FROM p
WHERE len(f) = 27 AND url_id IS NOT NULL AND label IS NOT NULL
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
