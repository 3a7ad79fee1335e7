-- Known words (count 5+, case kept) of each post as vocabulary indices, in chunks of 1000.
WITH t AS (
  SELECT path, unnest(list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '')) AS word,
         unnest(range(1, len(list_filter(regexp_split_to_array(text, '\s+'), lambda x: x <> '')) + 1)) AS pos
  FROM posts
),
vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS INTEGER) AS idx
  FROM t GROUP BY word HAVING count(*) >= 5
),
k AS (
  SELECT t.path, t.pos, v.idx, row_number() OVER (PARTITION BY t.path ORDER BY t.pos) - 1 AS k
  FROM t JOIN vocab v USING (word)
)
SELECT path, CAST(floor(k / 1000) AS INTEGER) AS chunk, list(idx ORDER BY k) AS word_idx
FROM k GROUP BY path, floor(k / 1000)
