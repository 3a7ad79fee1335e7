-- Pearson r of every pair of weather and count columns over rows without NULLs; NULL for constants.
WITH r AS (
  SELECT temp, atemp, hum, windspeed, CAST(casual AS DOUBLE) AS casual, CAST(registered AS DOUBLE) AS registered,
         CAST(cnt AS DOUBLE) AS cnt
  FROM rentals
  WHERE temp IS NOT NULL AND atemp IS NOT NULL AND hum IS NOT NULL AND windspeed IS NOT NULL
    AND casual IS NOT NULL AND registered IS NOT NULL AND cnt IS NOT NULL
), cols AS (
  SELECT * FROM (VALUES (1, 'temp'), (2, 'atemp'), (3, 'hum'), (4, 'windspeed'), (5, 'casual'),
                        (6, 'registered'), (7, 'cnt')) AS c(i, name)
), long AS (
  SELECT row_number() OVER () AS rid, * FROM r
), v AS (
  SELECT rid, c.i, c.name,
         CASE c.name WHEN 'temp' THEN temp WHEN 'atemp' THEN atemp WHEN 'hum' THEN hum
                     WHEN 'windspeed' THEN windspeed WHEN 'casual' THEN casual
                     WHEN 'registered' THEN registered ELSE cnt END AS x
  FROM long, cols c
)
SELECT a.name AS col_i, b.name AS col_j,
       CASE WHEN stddev_samp(a.x) * stddev_samp(b.x) = 0 THEN NULL
            ELSE covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END AS r
FROM v a JOIN v b ON a.rid = b.rid AND a.i < b.i
GROUP BY a.name, b.name
