-- Mean and sample stddev of weekly hours per age, NULL age first.
SELECT age, avg(hours_per_week) AS avg_hours, stddev_samp(hours_per_week) AS stddev_hours
FROM census_train GROUP BY age ORDER BY age ASC NULLS FIRST
