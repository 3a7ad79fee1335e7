-- Occurrences of each word within each arrived file (one file per batch).
SELECT file_name, word, count(*) AS n FROM @feed_words AS w GROUP BY file_name, word
