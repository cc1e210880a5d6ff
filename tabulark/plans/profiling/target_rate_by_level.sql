-- Positive-class share per cleaned value; positive = the rarer cleaned income (ties: greater value).
WITH cleaned AS (
  SELECT trim(workclass, ' .') AS workclass, trim(education, ' .') AS education,
         trim(marital_status, ' .') AS marital_status, trim(occupation, ' .') AS occupation,
         trim(relationship, ' .') AS relationship, trim(race, ' .') AS race,
         trim(sex, ' .') AS sex, trim(native_country, ' .') AS native_country,
         trim(income, ' .') AS income
  FROM census_train
), kept AS (SELECT * FROM cleaned WHERE income IS NOT NULL),
pos AS (
  SELECT income FROM kept GROUP BY income ORDER BY count(*) ASC, income DESC LIMIT 1
), flagged AS (
  SELECT kept.*, (kept.income = (SELECT income FROM pos)) AS is_pos FROM kept
), l AS (
  SELECT 'workclass' AS column_name, workclass AS value, is_pos FROM flagged
  UNION ALL SELECT 'education', education, is_pos FROM flagged
  UNION ALL SELECT 'marital_status', marital_status, is_pos FROM flagged
  UNION ALL SELECT 'occupation', occupation, is_pos FROM flagged
  UNION ALL SELECT 'relationship', relationship, is_pos FROM flagged
  UNION ALL SELECT 'race', race, is_pos FROM flagged
  UNION ALL SELECT 'sex', sex, is_pos FROM flagged
  UNION ALL SELECT 'native_country', native_country, is_pos FROM flagged
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(is_pos) AS BIGINT) AS n_positive,
       CAST(count_if(is_pos) AS DOUBLE) / count(*) AS positive_rate
FROM l GROUP BY column_name, value
