-- Posts and distinct texts per group (path before the first '/'), ranked by count then label.
WITH g AS (
  SELECT split_part(path, '/', 1) AS label, count(*) AS n, count(DISTINCT text) AS distinct_texts
  FROM posts GROUP BY 1
)
SELECT label, n, distinct_texts, CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank FROM g
