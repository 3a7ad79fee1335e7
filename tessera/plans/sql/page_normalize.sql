-- Features over their Euclidean norm and over their largest absolute value; zero vectors unchanged.
WITH pts AS (SELECT * FROM @page_points),
n AS (
  SELECT url_id, features,
         sqrt(list_sum(list_transform(features, lambda x: x * x))) AS l2n,
         list_max(list_transform(features, lambda x: abs(x))) AS linfn
  FROM pts
)
SELECT url_id,
       CASE WHEN l2n = 0 THEN features ELSE list_transform(features, lambda x: x / l2n) END AS l2,
       CASE WHEN linfn = 0 THEN features ELSE list_transform(features, lambda x: x / linfn) END AS linf
FROM n
