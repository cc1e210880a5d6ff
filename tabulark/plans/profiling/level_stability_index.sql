-- Population stability index of each string column's value shares, train versus test.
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
         CAST(sum(n_train) AS DOUBLE) / (SELECT count(*) FROM census_train) AS a,
         CAST(sum(n_test) AS DOUBLE) / (SELECT count(*) FROM census_test) AS b
  FROM c GROUP BY column_name, value
), p AS (
  SELECT column_name, CAST(count(*) AS BIGINT) AS n_levels,
         sum((b - a) * ln(greatest(b, 1e-4) / greatest(a, 1e-4))) AS psi
  FROM s GROUP BY column_name
)
SELECT column_name, n_levels, CAST(psi AS DOUBLE) AS psi,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate' ELSE 'shifted' END AS band
FROM p
