-- '?' markers (after trimming blanks) and NULLs per split and string column.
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
), l AS (SELECT 'train' AS split, * FROM tr UNION ALL SELECT 'test', * FROM te)
SELECT split, column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(trim(value, ' ') = '?') AS BIGINT) AS n_unknown,
       CAST(count_if(value IS NULL) AS BIGINT) AS n_null
FROM l GROUP BY split, column_name
