-- 0/1 presence of each stored string value in train and in test.
WITH tr AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_train
  UNION ALL SELECT 'education', education FROM census_train
  UNION ALL SELECT 'marital_status', marital_status FROM census_train
  UNION ALL SELECT 'occupation', occupation FROM census_train
  UNION ALL SELECT 'relationship', relationship FROM census_train
  UNION ALL SELECT 'race', race FROM census_train
  UNION ALL SELECT 'sex', sex FROM census_train
  UNION ALL SELECT 'native_country', native_country FROM census_train
  UNION ALL SELECT 'income', income FROM census_train
), te AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_test
  UNION ALL SELECT 'education', education FROM census_test
  UNION ALL SELECT 'marital_status', marital_status FROM census_test
  UNION ALL SELECT 'occupation', occupation FROM census_test
  UNION ALL SELECT 'relationship', relationship FROM census_test
  UNION ALL SELECT 'race', race FROM census_test
  UNION ALL SELECT 'sex', sex FROM census_test
  UNION ALL SELECT 'native_country', native_country FROM census_test
  UNION ALL SELECT 'income', income FROM census_test
), c AS (
  SELECT DISTINCT column_name, value, 1 AS in_train, 0 AS in_test FROM tr
  UNION ALL
  SELECT DISTINCT column_name, value, 0, 1 FROM te
)
SELECT column_name, value, CAST(max(in_train) AS INTEGER) AS in_train,
       CAST(max(in_test) AS INTEGER) AS in_test
FROM c GROUP BY column_name, value
