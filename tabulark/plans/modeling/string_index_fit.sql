-- Index of each stored non-NULL train value by falling count, ties by code point.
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
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS level_index
FROM l WHERE value IS NOT NULL GROUP BY column_name, value
