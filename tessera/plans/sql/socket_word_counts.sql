-- Occurrences of each word within each two-second slot of arrival time, named by its first second since 1970.
SELECT CAST(floor(epoch(arrived_at) / 2) * 2 AS BIGINT) AS batch_start, word, count(*) AS n
FROM @feed_words AS w GROUP BY 1, word
