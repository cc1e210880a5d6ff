WITH cleaned AS (
    SELECT split, age,
           trim(workclass, ' .') AS workclass,
           fnlwgt,
           trim(education, ' .') AS education,
           education_num,
           trim(marital_status, ' .') AS marital_status,
           trim(occupation, ' .') AS occupation,
           trim(relationship, ' .') AS relationship,
           trim(race, ' .') AS race,
           trim(sex, ' .') AS sex,
           capital_gain,
           capital_loss,
           hours_per_week,
           trim(native_country, ' .') AS native_country,
           trim(income, ' .') AS income
    FROM (SELECT 'train' AS split, * FROM census_train
          UNION ALL SELECT 'test' AS split, * FROM census_test)
), levels AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT workclass, education, marital_status, occupation, relationship, race, sex, native_country FROM cleaned WHERE split = 'train')
          ON * INTO NAME column_name VALUE value)
    WHERE value <> '?'
    GROUP BY ALL
), modes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS value FROM levels GROUP BY column_name
), fills AS (
    SELECT floor(median(age))::INT AS age,
           median(fnlwgt) AS fnlwgt,
           median(education_num) AS education_num,
           median(capital_gain) AS capital_gain,
           median(capital_loss) AS capital_loss,
           median(hours_per_week) AS hours_per_week,
           (SELECT value FROM modes WHERE column_name = 'workclass') AS workclass,
           (SELECT value FROM modes WHERE column_name = 'education') AS education,
           (SELECT value FROM modes WHERE column_name = 'marital_status') AS marital_status,
           (SELECT value FROM modes WHERE column_name = 'occupation') AS occupation,
           (SELECT value FROM modes WHERE column_name = 'relationship') AS relationship,
           (SELECT value FROM modes WHERE column_name = 'race') AS race,
           (SELECT value FROM modes WHERE column_name = 'sex') AS sex,
           (SELECT value FROM modes WHERE column_name = 'native_country') AS native_country
    FROM census_train
)
SELECT split,
       coalesce(c.age, f.age) AS age,
       coalesce(nullif(c.workclass, '?'), f.workclass) AS workclass,
       coalesce(c.fnlwgt, f.fnlwgt) AS fnlwgt,
       coalesce(nullif(c.education, '?'), f.education) AS education,
       coalesce(c.education_num, f.education_num) AS education_num,
       coalesce(nullif(c.marital_status, '?'), f.marital_status) AS marital_status,
       coalesce(nullif(c.occupation, '?'), f.occupation) AS occupation,
       coalesce(nullif(c.relationship, '?'), f.relationship) AS relationship,
       coalesce(nullif(c.race, '?'), f.race) AS race,
       coalesce(nullif(c.sex, '?'), f.sex) AS sex,
       coalesce(c.capital_gain, f.capital_gain) AS capital_gain,
       coalesce(c.capital_loss, f.capital_loss) AS capital_loss,
       coalesce(c.hours_per_week, f.hours_per_week) AS hours_per_week,
       coalesce(nullif(c.native_country, '?'), f.native_country) AS native_country,
       c.income,
       list_filter([
           CASE WHEN c.age IS NULL AND f.age IS NOT NULL THEN 'age' END,
           CASE WHEN nullif(c.workclass, '?') IS NULL AND f.workclass IS NOT NULL THEN 'workclass' END,
           CASE WHEN c.fnlwgt IS NULL AND f.fnlwgt IS NOT NULL THEN 'fnlwgt' END,
           CASE WHEN nullif(c.education, '?') IS NULL AND f.education IS NOT NULL THEN 'education' END,
           CASE WHEN c.education_num IS NULL AND f.education_num IS NOT NULL THEN 'education_num' END,
           CASE WHEN nullif(c.marital_status, '?') IS NULL AND f.marital_status IS NOT NULL THEN 'marital_status' END,
           CASE WHEN nullif(c.occupation, '?') IS NULL AND f.occupation IS NOT NULL THEN 'occupation' END,
           CASE WHEN nullif(c.relationship, '?') IS NULL AND f.relationship IS NOT NULL THEN 'relationship' END,
           CASE WHEN nullif(c.race, '?') IS NULL AND f.race IS NOT NULL THEN 'race' END,
           CASE WHEN nullif(c.sex, '?') IS NULL AND f.sex IS NOT NULL THEN 'sex' END,
           CASE WHEN c.capital_gain IS NULL AND f.capital_gain IS NOT NULL THEN 'capital_gain' END,
           CASE WHEN c.capital_loss IS NULL AND f.capital_loss IS NOT NULL THEN 'capital_loss' END,
           CASE WHEN c.hours_per_week IS NULL AND f.hours_per_week IS NOT NULL THEN 'hours_per_week' END,
           CASE WHEN nullif(c.native_country, '?') IS NULL AND f.native_country IS NOT NULL THEN 'native_country' END
       ], lambda name: name IS NOT NULL) AS filled
FROM cleaned c CROSS JOIN fills f
