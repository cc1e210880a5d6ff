-- Age and weekly hours as a two-element double array; NULL becomes NaN.
SELECT age, hours_per_week,
       [coalesce(CAST(age AS DOUBLE), CAST('NaN' AS DOUBLE)),
        coalesce(hours_per_week, CAST('NaN' AS DOUBLE))] AS features
FROM census_train
