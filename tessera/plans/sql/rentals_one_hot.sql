-- One full block per categorical column (levels ascending), then four weather values with NULL as 0.
WITH lv AS (
  SELECT list_sort(list_distinct(list(season))) AS l_season, list_sort(list_distinct(list(yr))) AS l_yr,
         list_sort(list_distinct(list(mnth))) AS l_mnth, list_sort(list_distinct(list(hr))) AS l_hr,
         list_sort(list_distinct(list(holiday))) AS l_holiday, list_sort(list_distinct(list(weekday))) AS l_weekday,
         list_sort(list_distinct(list(workingday))) AS l_workingday,
         list_sort(list_distinct(list(weathersit))) AS l_weathersit
  FROM rentals
)
SELECT instant,
       list_transform(l_season, lambda v: CASE WHEN v = season THEN 1.0 ELSE 0.0 END)
       || list_transform(l_yr, lambda v: CASE WHEN v = yr THEN 1.0 ELSE 0.0 END)
       || list_transform(l_mnth, lambda v: CASE WHEN v = mnth THEN 1.0 ELSE 0.0 END)
       || list_transform(l_hr, lambda v: CASE WHEN v = hr THEN 1.0 ELSE 0.0 END)
       || list_transform(l_holiday, lambda v: CASE WHEN v = holiday THEN 1.0 ELSE 0.0 END)
       || list_transform(l_weekday, lambda v: CASE WHEN v = weekday THEN 1.0 ELSE 0.0 END)
       || list_transform(l_workingday, lambda v: CASE WHEN v = workingday THEN 1.0 ELSE 0.0 END)
       || list_transform(l_weathersit, lambda v: CASE WHEN v = weathersit THEN 1.0 ELSE 0.0 END)
       || [CAST(temp AS DOUBLE), CAST(atemp AS DOUBLE), coalesce(hum, 0.0), coalesce(windspeed, 0.0)] AS features,
       CAST(cnt AS DOUBLE) AS label
FROM rentals, lv
