-- Error metrics of predicting each row's (hour, working day) mean count.
WITH m AS (SELECT hr, workingday, avg(cnt) AS prediction FROM rentals GROUP BY hr, workingday),
s AS (SELECT CAST(r.cnt AS DOUBLE) AS y, m.prediction AS p FROM rentals r JOIN m USING (hr, workingday)),
t AS (SELECT avg(y) AS my FROM s)
SELECT avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       1 - sum((y - p) * (y - p)) / sum((y - my) * (y - my)) AS r2,
       avg((p - my) * (p - my)) AS explained_variance,
       avg(power(ln(1 + y) - ln(1 + p), 2)) AS msle, sqrt(avg(power(ln(1 + y) - ln(1 + p), 2))) AS rmsle
FROM s, t
