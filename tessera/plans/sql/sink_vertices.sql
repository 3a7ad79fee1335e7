-- Every vertex with its targets; vertices that only receive edges are sinks with an empty list.
WITH e AS (SELECT DISTINCT * FROM @follow_edges),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
a AS (SELECT src, list_sort(list(dst)) AS targets FROM e GROUP BY src)
SELECT v.id, coalesce(a.targets, []::VARCHAR[]) AS targets, a.src IS NULL AS is_sink
FROM v LEFT JOIN a ON a.src = v.id
