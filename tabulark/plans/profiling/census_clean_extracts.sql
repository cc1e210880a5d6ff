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
), known AS (
    SELECT * FROM cleaned
    WHERE age IS NOT NULL
      AND workclass IS NOT NULL AND workclass <> '?'
      AND fnlwgt IS NOT NULL
      AND education IS NOT NULL AND education <> '?'
      AND education_num IS NOT NULL
      AND marital_status IS NOT NULL AND marital_status <> '?'
      AND occupation IS NOT NULL AND occupation <> '?'
      AND relationship IS NOT NULL AND relationship <> '?'
      AND race IS NOT NULL AND race <> '?'
      AND sex IS NOT NULL AND sex <> '?'
      AND capital_gain IS NOT NULL
      AND capital_loss IS NOT NULL
      AND hours_per_week IS NOT NULL
      AND native_country IS NOT NULL AND native_country <> '?'
      AND income IS NOT NULL AND income <> '?'
)
SELECT max(split) AS split, age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country,
       min(income) AS income
FROM known
GROUP BY age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country
HAVING min(income) = max(income)
