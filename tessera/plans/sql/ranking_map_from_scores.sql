-- MAP@10 of rated movies ranked by mean rating (ties by id) against movies rated 4 or more.
WITH per AS (
  SELECT user_id, movie_id, avg(rating) AS score, max(CASE WHEN rating >= 4 THEN 1 ELSE 0 END) AS rel
  FROM ratings GROUP BY user_id, movie_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rnk FROM per
), top AS (
  SELECT *, sum(rel) OVER (PARTITION BY user_id ORDER BY rnk) AS hits FROM ranked WHERE rnk <= 10
), ap AS (
  SELECT p.user_id,
         CASE WHEN sum(p.rel) > 0
              THEN coalesce((SELECT sum(t.hits / t.rnk) FROM top t WHERE t.user_id = p.user_id AND t.rel = 1), 0) / sum(p.rel)
              ELSE 0 END AS ap
  FROM per p GROUP BY p.user_id
)
SELECT count(*) AS users, avg(ap) AS map_at_10 FROM ap
