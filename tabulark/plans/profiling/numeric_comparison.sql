-- Count, mean, sample stddev, min and max of each numeric column, train beside test.
WITH tr AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM census_train
  UNION ALL SELECT 'fnlwgt', fnlwgt FROM census_train
  UNION ALL SELECT 'education_num', education_num FROM census_train
  UNION ALL SELECT 'capital_gain', capital_gain FROM census_train
  UNION ALL SELECT 'capital_loss', capital_loss FROM census_train
  UNION ALL SELECT 'hours_per_week', hours_per_week FROM census_train
), te AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM census_test
  UNION ALL SELECT 'fnlwgt', fnlwgt FROM census_test
  UNION ALL SELECT 'education_num', education_num FROM census_test
  UNION ALL SELECT 'capital_gain', capital_gain FROM census_test
  UNION ALL SELECT 'capital_loss', capital_loss FROM census_test
  UNION ALL SELECT 'hours_per_week', hours_per_week FROM census_test
), st AS (
  SELECT 'train' AS split, column_name, CAST(count(v) AS DOUBLE) AS count, avg(v) AS mean,
         stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max FROM tr GROUP BY column_name
  UNION ALL
  SELECT 'test', column_name, CAST(count(v) AS DOUBLE), avg(v), stddev_samp(v), min(v), max(v)
  FROM te GROUP BY column_name
), l AS (
  SELECT split, column_name, 'count' AS summary, count AS v FROM st
  UNION ALL SELECT split, column_name, 'mean', mean FROM st
  UNION ALL SELECT split, column_name, 'stddev', stddev FROM st
  UNION ALL SELECT split, column_name, 'min', min FROM st
  UNION ALL SELECT split, column_name, 'max', max FROM st
), cmp AS (
  SELECT column_name, summary,
         max(v) FILTER (WHERE split = 'train') AS train,
         max(v) FILTER (WHERE split = 'test') AS test
  FROM l GROUP BY column_name, summary
)
SELECT column_name, summary, CAST(train AS DOUBLE) AS train, CAST(test AS DOUBLE) AS test FROM cmp
