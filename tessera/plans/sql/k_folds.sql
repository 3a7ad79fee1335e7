-- Fold of each row: floor(position * 5 / rows) in (user, movie, time, rating) order.
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating) - 1 AS idx, count(*) OVER () AS n
  FROM ratings
)
SELECT user_id, movie_id, rating, rated_at, CAST(floor(idx * 5 / n) AS INTEGER) AS fold FROM o
