-- Genre names of each movie in flag position order; empty when no flag names a genre.
WITH f AS (
  SELECT m.movie_id, g.genre, i - 1 AS pos
  FROM movies m, range(1, len(m.genre_flags) + 1) AS t(i), genres g
  WHERE m.genre_flags[i] = 1 AND g.genre_idx = i - 1
)
SELECT m.movie_id, m.title,
       coalesce((SELECT list(f.genre ORDER BY f.pos, f.genre) FROM f WHERE f.movie_id = m.movie_id), []::VARCHAR[]) AS genres
FROM movies m
