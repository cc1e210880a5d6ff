-- Rows, mean and sample stddev of capital gain per education value, NULL first.
SELECT education, CAST(count(*) AS BIGINT) AS n_rows, avg(capital_gain) AS avg_gain,
       stddev_samp(capital_gain) AS stddev_gain
FROM census_train GROUP BY education ORDER BY education ASC NULLS FIRST
