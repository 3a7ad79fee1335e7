-- tf x ln((N + 1) / (df + 1)) per (post, lower-cased whitespace term).
WITH t AS (
  SELECT path, unnest(list_filter(regexp_split_to_array(lower(text), '\s+'), lambda x: x <> '')) AS term FROM posts
),
tf AS (SELECT path, term, CAST(count(*) AS DOUBLE) AS tf FROM t GROUP BY path, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM posts)
SELECT tf.path, tf.term, tf.tf, tf.tf * ln((n.n + 1) / (df.df + 1)) AS weight
FROM tf JOIN df USING (term), n
