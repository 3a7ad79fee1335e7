-- Rows and Pearson r of temperature against count per system; NULL for constants or under two rows.
SELECT system_id, count(*) AS n,
       CASE WHEN stddev_samp(temp) * stddev_samp(cnt) = 0 THEN NULL
            ELSE covar_samp(temp, cnt) / (stddev_samp(temp) * stddev_samp(cnt)) END AS r
FROM rentals GROUP BY system_id
