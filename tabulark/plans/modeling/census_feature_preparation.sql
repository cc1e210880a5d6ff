-- Cleaned, quarantined, train-indexed and one-hot encoded census rows, income as the label.
WITH tr AS (SELECT age, trim(workclass, ' .') AS workclass, fnlwgt, trim(education, ' .') AS education, education_num, trim(marital_status, ' .') AS marital_status, trim(occupation, ' .') AS occupation, trim(relationship, ' .') AS relationship, trim(race, ' .') AS race, trim(sex, ' .') AS sex, capital_gain, capital_loss, hours_per_week, trim(native_country, ' .') AS native_country, trim(income, ' .') AS income FROM census_train),
te AS (SELECT age, trim(workclass, ' .') AS workclass, fnlwgt, trim(education, ' .') AS education, education_num, trim(marital_status, ' .') AS marital_status, trim(occupation, ' .') AS occupation, trim(relationship, ' .') AS relationship, trim(race, ' .') AS race, trim(sex, ' .') AS sex, capital_gain, capital_loss, hours_per_week, trim(native_country, ' .') AS native_country, trim(income, ' .') AS income FROM census_test),
kept_tr AS (SELECT * FROM tr WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL AND income IS NOT NULL),
lv AS (
  SELECT column_name, value,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS idx
  FROM (
    SELECT 'workclass' AS column_name, workclass AS value FROM kept_tr
    UNION ALL SELECT 'education', education FROM kept_tr
    UNION ALL SELECT 'marital_status', marital_status FROM kept_tr
    UNION ALL SELECT 'occupation', occupation FROM kept_tr
    UNION ALL SELECT 'relationship', relationship FROM kept_tr
    UNION ALL SELECT 'race', race FROM kept_tr
    UNION ALL SELECT 'sex', sex FROM kept_tr
    UNION ALL SELECT 'native_country', native_country FROM kept_tr
    UNION ALL SELECT 'income', income FROM kept_tr
  ) GROUP BY column_name, value),
kc AS (SELECT column_name, count(*) AS k FROM lv GROUP BY column_name),
r AS (
  SELECT 'train' AS split, * FROM kept_tr
  UNION ALL
  SELECT 'test', * FROM te WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL AND income IS NOT NULL)
SELECT r.split, CAST(l_income.idx AS DOUBLE) AS label,
       list_concat([CAST(r.age AS DOUBLE), CAST(r.fnlwgt AS DOUBLE), CAST(r.education_num AS DOUBLE), CAST(r.capital_gain AS DOUBLE), CAST(r.capital_loss AS DOUBLE), CAST(r.hours_per_week AS DOUBLE)],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'workclass') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_workclass.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'education') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_education.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'marital_status') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_marital_status.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'occupation') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_occupation.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'relationship') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_relationship.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'race') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_race.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'sex') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_sex.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
         list_transform(range(CAST((SELECT k FROM kc WHERE column_name = 'native_country') - 1 AS BIGINT)), lambda i: CASE WHEN i = l_native_country.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[]) AS features
FROM r
  JOIN lv l_workclass ON l_workclass.column_name = 'workclass' AND l_workclass.value = r.workclass
  JOIN lv l_education ON l_education.column_name = 'education' AND l_education.value = r.education
  JOIN lv l_marital_status ON l_marital_status.column_name = 'marital_status' AND l_marital_status.value = r.marital_status
  JOIN lv l_occupation ON l_occupation.column_name = 'occupation' AND l_occupation.value = r.occupation
  JOIN lv l_relationship ON l_relationship.column_name = 'relationship' AND l_relationship.value = r.relationship
  JOIN lv l_race ON l_race.column_name = 'race' AND l_race.value = r.race
  JOIN lv l_sex ON l_sex.column_name = 'sex' AND l_sex.value = r.sex
  JOIN lv l_native_country ON l_native_country.column_name = 'native_country' AND l_native_country.value = r.native_country
  JOIN lv l_income ON l_income.column_name = 'income' AND l_income.value = r.income
