-- Whole-table counts and means of the ratings.
SELECT count(*) AS n, count(*) FILTER (WHERE rating >= 4) AS high, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(DISTINCT (user_id, movie_id)) AS pairs
FROM ratings
