-- The 20 most and 20 least frequent tokens at the 'minlen' stage, ties by token.
WITH m AS (SELECT token, n FROM @news_vocabulary_profile WHERE stage = 'minlen'),
most AS (SELECT 'most' AS side, row_number() OVER (ORDER BY n DESC, token) AS pos, token, n FROM m),
least AS (SELECT 'least' AS side, row_number() OVER (ORDER BY n, token) AS pos, token, n FROM m)
SELECT side, CAST(pos AS INTEGER) AS pos, token, n FROM most WHERE pos <= 20
UNION ALL
SELECT side, CAST(pos AS INTEGER) AS pos, token, n FROM least WHERE pos <= 20
