-- Distinct rated movies per user in ascending order, and the user's rating rows.
SELECT user_id, list_sort(list_distinct(list(movie_id))) AS movies, count(*) AS n_rows
FROM ratings GROUP BY user_id
