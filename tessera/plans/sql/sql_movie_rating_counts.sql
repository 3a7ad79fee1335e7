-- Rating rows and mean rating (6 decimals) per rated movie, with its title.
SELECT r.movie_id, m.title, count(*) AS n, round(avg(r.rating), 6) AS mean_rating
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
GROUP BY r.movie_id, m.title
