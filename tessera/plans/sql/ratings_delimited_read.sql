-- Reading the tab-separated copy gives back the three leading columns.
SELECT user_id, movie_id, CAST(CAST(rating AS BIGINT) AS DOUBLE) AS rating FROM ratings
