-- Occurrences of each word over all feed lines.
SELECT word, count(*) AS n FROM @feed_words AS w GROUP BY word
