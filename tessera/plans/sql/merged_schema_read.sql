-- yr=0 rows keep casual, yr=1 rows keep registered, both with the year from the folder.
SELECT instant, cnt, CASE WHEN yr = 0 THEN casual END AS casual, CASE WHEN yr = 1 THEN registered END AS registered, yr
FROM rentals WHERE yr IN (0, 1)
