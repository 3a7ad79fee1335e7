-- Followers with a larger id per member (parallel edges count): how many and their mean id.
WITH e AS (SELECT TRY_CAST(src AS BIGINT) AS s, TRY_CAST(dst AS BIGINT) AS d FROM @follow_edges)
SELECT d AS id, count(*) AS n, avg(s) AS mean_attr
FROM e WHERE s IS NOT NULL AND d IS NOT NULL AND s > d GROUP BY d
