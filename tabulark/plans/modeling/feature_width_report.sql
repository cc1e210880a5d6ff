-- Start and width of each factor's one-hot block in the prepared income features.
WITH tr AS (SELECT age, trim(workclass, ' .') AS workclass, fnlwgt, trim(education, ' .') AS education, education_num, trim(marital_status, ' .') AS marital_status, trim(occupation, ' .') AS occupation, trim(relationship, ' .') AS relationship, trim(race, ' .') AS race, trim(sex, ' .') AS sex, capital_gain, capital_loss, hours_per_week, trim(native_country, ' .') AS native_country, trim(income, ' .') AS income FROM census_train),
kept_tr AS (SELECT * FROM tr WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL AND income IS NOT NULL),
kc AS (
  SELECT column_name, count(DISTINCT value) AS k FROM (
    SELECT 'workclass' AS column_name, workclass AS value FROM kept_tr
    UNION ALL SELECT 'education', education FROM kept_tr
    UNION ALL SELECT 'marital_status', marital_status FROM kept_tr
    UNION ALL SELECT 'occupation', occupation FROM kept_tr
    UNION ALL SELECT 'relationship', relationship FROM kept_tr
    UNION ALL SELECT 'race', race FROM kept_tr
    UNION ALL SELECT 'sex', sex FROM kept_tr
    UNION ALL SELECT 'native_country', native_country FROM kept_tr
    UNION ALL SELECT 'income', income FROM kept_tr
  ) GROUP BY column_name),
o AS (
    SELECT 'workclass' AS column_name, 0 AS pos
    UNION ALL SELECT 'education', 1
    UNION ALL SELECT 'marital_status', 2
    UNION ALL SELECT 'occupation', 3
    UNION ALL SELECT 'relationship', 4
    UNION ALL SELECT 'race', 5
    UNION ALL SELECT 'sex', 6
    UNION ALL SELECT 'native_country', 7),
w AS (SELECT o.column_name, o.pos, CAST(kc.k AS INTEGER) AS n_levels,
             CAST(greatest(kc.k - 1, 0) AS INTEGER) AS width
      FROM o JOIN kc ON o.column_name = kc.column_name)
SELECT column_name, n_levels, width,
       CAST(6 + coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS block_start,
       CAST(6 + sum(width) OVER () AS INTEGER) AS total_width
FROM w
