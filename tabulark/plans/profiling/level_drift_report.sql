-- Share of each stored string value per split, and test minus train.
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
  SELECT column_name, value, count(*) AS n_train, 0 AS n_test FROM tr GROUP BY ALL
  UNION ALL
  SELECT column_name, value, 0, count(*) FROM te GROUP BY ALL
), s AS (
  SELECT column_name, value,
         sum(n_train) / (SELECT count(*) FROM census_train) AS share_train,
         sum(n_test) / (SELECT count(*) FROM census_test) AS share_test
  FROM c GROUP BY column_name, value
)
SELECT column_name, value, CAST(share_train AS DOUBLE) AS share_train,
       CAST(share_test AS DOUBLE) AS share_test,
       CAST(share_test - share_train AS DOUBLE) AS diff
FROM s
