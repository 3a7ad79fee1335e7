-- Rows 1..r for every rating r >= 1.
SELECT user_id, movie_id, CAST(k AS INTEGER) AS k
FROM ratings, range(1, CAST(rating AS BIGINT) + 1) AS t(k)
WHERE CAST(rating AS BIGINT) >= 1
