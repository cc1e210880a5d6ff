-- Level presence (1.0/0.0) of every factor value and numeric summaries, train beside test.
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
), tr_l AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_train
  UNION ALL SELECT 'education', education FROM census_train
  UNION ALL SELECT 'marital_status', marital_status FROM census_train
  UNION ALL SELECT 'occupation', occupation FROM census_train
  UNION ALL SELECT 'relationship', relationship FROM census_train
  UNION ALL SELECT 'race', race FROM census_train
  UNION ALL SELECT 'sex', sex FROM census_train
  UNION ALL SELECT 'native_country', native_country FROM census_train
  UNION ALL SELECT 'income', income FROM census_train
), te_l AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_test
  UNION ALL SELECT 'education', education FROM census_test
  UNION ALL SELECT 'marital_status', marital_status FROM census_test
  UNION ALL SELECT 'occupation', occupation FROM census_test
  UNION ALL SELECT 'relationship', relationship FROM census_test
  UNION ALL SELECT 'race', race FROM census_test
  UNION ALL SELECT 'sex', sex FROM census_test
  UNION ALL SELECT 'native_country', native_country FROM census_test
  UNION ALL SELECT 'income', income FROM census_test
), lv AS (
  SELECT DISTINCT column_name, value, 1.0 AS in_train, 0.0 AS in_test FROM tr_l
  UNION ALL
  SELECT DISTINCT column_name, value, 0.0, 1.0 FROM te_l
)
SELECT 'level' AS kind, column_name, value, CAST(NULL AS VARCHAR) AS statistic,
       CAST(max(in_train) AS DOUBLE) AS train, CAST(max(in_test) AS DOUBLE) AS test
FROM lv GROUP BY column_name, value
UNION ALL
SELECT 'numeric', column_name, CAST(NULL AS VARCHAR), summary, CAST(train AS DOUBLE), CAST(test AS DOUBLE)
FROM cmp
