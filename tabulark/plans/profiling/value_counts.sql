-- Rows per stored value of every string column, ranked by falling count, ties by value (NULL first).
WITH l AS (
  SELECT 'workclass' AS column_name, workclass AS value FROM census_train
  UNION ALL SELECT 'education', education FROM census_train
  UNION ALL SELECT 'marital_status', marital_status FROM census_train
  UNION ALL SELECT 'occupation', occupation FROM census_train
  UNION ALL SELECT 'relationship', relationship FROM census_train
  UNION ALL SELECT 'race', race FROM census_train
  UNION ALL SELECT 'sex', sex FROM census_train
  UNION ALL SELECT 'native_country', native_country FROM census_train
  UNION ALL SELECT 'income', income FROM census_train
), c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
