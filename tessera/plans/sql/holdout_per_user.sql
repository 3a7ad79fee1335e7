-- Positions 1..10 of each user's ratings by (rated_at, movie_id, rating) are the test set.
WITH p AS (
  SELECT user_id, movie_id, rating, rated_at,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS INTEGER) AS pos
  FROM ratings
)
SELECT user_id, movie_id, rating, rated_at, pos,
       CASE WHEN pos BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS "set"
FROM p
