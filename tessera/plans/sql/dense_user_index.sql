-- 0-based rank of each distinct user id.
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
