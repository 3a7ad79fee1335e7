-- Liked titles (rating >= 4) per user joined by commas in movie order, split back into items.
WITH liked AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4),
lines AS (
  SELECT l.user_id, string_agg(m.title, ',' ORDER BY l.movie_id) AS line
  FROM liked l LEFT JOIN movies m ON m.movie_id = l.movie_id
  GROUP BY l.user_id
), items AS (
  SELECT user_id,
         CASE WHEN coalesce(line, '') = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS items
  FROM lines
)
SELECT user_id, items,
       map_from_entries(list_transform(list_distinct(items), lambda x: {'k': x, 'v': 0})) AS item_map
FROM items
