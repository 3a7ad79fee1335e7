-- Distinct targets per source, ascending as text, with their count.
SELECT src, list_sort(list(DISTINCT dst)) AS targets, count(DISTINCT dst) AS degree
FROM @follow_edges AS e GROUP BY src
