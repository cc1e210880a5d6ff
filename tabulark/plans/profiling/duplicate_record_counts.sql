-- Exact repeated records per split (all 15 columns equal, NULL equal to NULL).
WITH t AS (
  SELECT 'train' AS split, * FROM census_train
  UNION ALL SELECT 'test', * FROM census_test
), r AS (
  SELECT split, age, workclass, fnlwgt, education, education_num, marital_status, occupation,
         relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country,
         income, count(*) AS n
  FROM t GROUP BY ALL)
SELECT split, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(count_if(n > 1) AS BIGINT) AS n_repeated, CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM r GROUP BY split
