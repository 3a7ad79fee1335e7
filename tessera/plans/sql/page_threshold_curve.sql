-- Precision, recall, fpr and F-scores at each distinct value of feature 0 used as the score.
WITH per AS (
  SELECT features[1] AS t, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
  FROM @page_points GROUP BY 1
), c AS (
  SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM per
), m AS (
  SELECT t, tp, fp,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall,
         CASE WHEN N = 0 THEN 0.0 ELSE fp / N END AS fpr
  FROM c
)
SELECT t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, precision, recall, fpr,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN 0.25 * precision + recall = 0 THEN 0.0 ELSE 1.25 * precision * recall / (0.25 * precision + recall) END AS f05
FROM m
