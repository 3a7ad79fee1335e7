-- Each feature minus its mean over its sample deviation; 0 for constant positions.
WITH pts AS (SELECT * FROM @page_points),
stats AS (
  SELECT pos, avg(features[pos]) AS m, stddev_samp(features[pos]) AS s
  FROM pts, range(1, 23) AS t(pos) GROUP BY pos
), st AS (
  SELECT list(m ORDER BY pos) AS ms, list(s ORDER BY pos) AS ss FROM stats
)
SELECT url_id, label,
       list_transform(features, lambda x, i: CASE WHEN coalesce(ss[i], 0) = 0 THEN 0.0 ELSE (x - ms[i]) / ss[i] END) AS features
FROM pts, st
