WITH r AS (
    SELECT trim(education, ' .') AS education, trim(sex, ' .') AS sex,
           trim(income, ' .') AS income, fnlwgt, hours_per_week
    FROM (SELECT * FROM census_train UNION ALL SELECT * FROM census_test)
    WHERE fnlwgt IS NOT NULL
)
SELECT CASE grouping(education, sex) WHEN 0 THEN 'education_sex' WHEN 1 THEN 'education'
                                     WHEN 2 THEN 'sex' ELSE 'total' END AS grouping,
       education, sex, count(*) AS n_rows, sum(fnlwgt) AS persons,
       coalesce(sum(fnlwgt) FILTER (income = '>40K'), 0.0) / nullif(sum(fnlwgt), 0) AS high_income_share,
       sum(fnlwgt * hours_per_week) / nullif(sum(fnlwgt) FILTER (hours_per_week IS NOT NULL), 0) AS mean_hours
FROM r
GROUP BY GROUPING SETS ((education, sex), (education), (sex), ())
HAVING count(*) > 0
