-- Mean, sample variance, min, max and non-zero count of each feature position.
SELECT CAST(pos - 1 AS INTEGER) AS pos, avg(features[pos]) AS mean, var_samp(features[pos]) AS variance,
       min(features[pos]) AS min, max(features[pos]) AS max,
       count(*) FILTER (WHERE features[pos] <> 0) AS nonzeros
FROM @page_points AS pts, range(1, 23) AS t(pos)
GROUP BY pos
