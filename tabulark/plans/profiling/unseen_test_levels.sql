-- Cleaned non-NULL test values absent from the cleaned train values of the same column.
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
), trc AS (SELECT DISTINCT column_name, trim(value, ' .') AS value FROM tr),
tec AS (SELECT column_name, trim(value, ' .') AS value FROM te)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_test
FROM tec
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trc WHERE trc.column_name = tec.column_name AND trc.value = tec.value)
GROUP BY column_name, value
