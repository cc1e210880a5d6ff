-- Every train row plus survey weight times weekly hours.
SELECT *, CAST(fnlwgt AS DOUBLE) * CAST(hours_per_week AS DOUBLE) AS weighted_hours FROM census_train
