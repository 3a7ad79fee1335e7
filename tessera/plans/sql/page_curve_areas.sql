-- Trapezoid areas under ROC ((0,0) to (1,1)) and PR (from (0, first precision)) curves of feature 0.
WITH c AS (
  SELECT threshold, fpr, recall, precision,
         lag(fpr, 1, 0.0) OVER (ORDER BY threshold DESC) AS fpr0,
         lag(recall, 1, 0.0) OVER (ORDER BY threshold DESC) AS rec0,
         lag(precision) OVER (ORDER BY threshold DESC) AS prec0,
         first_value(precision) OVER (ORDER BY threshold DESC) AS p_first,
         row_number() OVER (ORDER BY threshold DESC) AS rn,
         count(*) OVER () AS cnt
  FROM @page_threshold_curve
)
SELECT sum((fpr - fpr0) * (recall + rec0) / 2) + max(CASE WHEN rn = cnt THEN (1 - fpr) * (recall + 1) / 2 END) AS auc_roc,
       sum(CASE WHEN prec0 IS NULL THEN recall * (precision + p_first) / 2
                ELSE (recall - rec0) * (precision + prec0) / 2 END) AS auc_pr
FROM c
