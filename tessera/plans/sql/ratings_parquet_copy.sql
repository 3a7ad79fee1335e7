-- A faithful copy is the ratings table itself.
SELECT user_id, movie_id, rating, rated_at FROM ratings
