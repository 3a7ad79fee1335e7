-- Multinomial naive Bayes with smoothing 1 on non-negative features, and its training accuracy.
WITH pts AS (SELECT row_number() OVER () AS rid, * FROM @page_points),
tot AS (SELECT count(*) AS n FROM pts),
cls AS (SELECT label, count(*) AS n_c FROM pts GROUP BY label),
s AS (SELECT label, pos, sum(features_nonneg[pos]) AS s FROM pts, range(1, 23) AS t(pos) GROUP BY label, pos),
sc AS (SELECT label, sum(s) AS s_c FROM s GROUP BY label),
params AS (
  SELECT s.label, s.pos, ln((cls.n_c + 1) / (tot.n + 2)) AS log_prior, ln((s.s + 1) / (sc.s_c + 22)) AS log_prob
  FROM s JOIN cls USING (label) JOIN sc USING (label), tot
),
scores AS (
  SELECT p.rid, p.label AS truth, q.label AS cls, max(q.log_prior) + sum(p.features_nonneg[q.pos] * q.log_prob) AS score
  FROM pts p, params q GROUP BY p.rid, p.label, q.label
),
pred AS (
  SELECT rid, truth,
         CASE WHEN max(score) FILTER (WHERE cls = 1) > max(score) FILTER (WHERE cls = 0) THEN 1 ELSE 0 END AS predicted
  FROM scores GROUP BY rid, truth
),
acc AS (SELECT avg(CASE WHEN predicted = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM pred)
SELECT CAST(label AS INTEGER) AS label, CAST(pos - 1 AS INTEGER) AS pos, log_prior, log_prob, accuracy
FROM params, acc
