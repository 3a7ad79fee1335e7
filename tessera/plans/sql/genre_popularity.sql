-- Ratings, raters and mean rating per genre of the rated movie; NULL genre for none.
WITH mg AS (
  SELECT m.movie_id, g.genre
  FROM movies m, range(1, len(m.genre_flags) + 1) AS t(i), genres g
  WHERE m.genre_flags[i] = 1 AND g.genre_idx = i - 1
)
SELECT mg.genre, count(*) AS n, count(DISTINCT r.user_id) AS raters, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN mg ON mg.movie_id = r.movie_id
GROUP BY mg.genre
