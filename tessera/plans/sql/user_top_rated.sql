-- Each user's ten best movies by their latest rating (ties to the higher rating), ties by movie id.
WITH latest AS (
  SELECT user_id, movie_id, max({'t': rated_at, 'r': rating}).r AS rating
  FROM ratings GROUP BY user_id, movie_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rnk FROM latest
)
SELECT r.user_id, CAST(r.rnk AS INTEGER) AS rank, r.movie_id, m.title, r.rating
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.movie_id
WHERE r.rnk <= 10
