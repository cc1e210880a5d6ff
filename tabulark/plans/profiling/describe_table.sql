-- Non-NULL count, mean, sample stddev, min, max of every train column (text min/max for strings).
WITH t AS (SELECT * FROM census_train)
SELECT 'age' AS column_name, CAST(count(age) AS BIGINT) AS n, avg(age) AS mean, stddev_samp(age) AS stddev,
       CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM t
UNION ALL SELECT 'workclass', count(workclass), NULL, NULL, NULL, NULL, min(workclass), max(workclass) FROM t
UNION ALL SELECT 'fnlwgt', count(fnlwgt), avg(fnlwgt), stddev_samp(fnlwgt), min(fnlwgt), max(fnlwgt), NULL, NULL FROM t
UNION ALL SELECT 'education', count(education), NULL, NULL, NULL, NULL, min(education), max(education) FROM t
UNION ALL SELECT 'education_num', count(education_num), avg(education_num), stddev_samp(education_num), min(education_num), max(education_num), NULL, NULL FROM t
UNION ALL SELECT 'marital_status', count(marital_status), NULL, NULL, NULL, NULL, min(marital_status), max(marital_status) FROM t
UNION ALL SELECT 'occupation', count(occupation), NULL, NULL, NULL, NULL, min(occupation), max(occupation) FROM t
UNION ALL SELECT 'relationship', count(relationship), NULL, NULL, NULL, NULL, min(relationship), max(relationship) FROM t
UNION ALL SELECT 'race', count(race), NULL, NULL, NULL, NULL, min(race), max(race) FROM t
UNION ALL SELECT 'sex', count(sex), NULL, NULL, NULL, NULL, min(sex), max(sex) FROM t
UNION ALL SELECT 'capital_gain', count(capital_gain), avg(capital_gain), stddev_samp(capital_gain), min(capital_gain), max(capital_gain), NULL, NULL FROM t
UNION ALL SELECT 'capital_loss', count(capital_loss), avg(capital_loss), stddev_samp(capital_loss), min(capital_loss), max(capital_loss), NULL, NULL FROM t
UNION ALL SELECT 'hours_per_week', count(hours_per_week), avg(hours_per_week), stddev_samp(hours_per_week), min(hours_per_week), max(hours_per_week), NULL, NULL FROM t
UNION ALL SELECT 'native_country', count(native_country), NULL, NULL, NULL, NULL, min(native_country), max(native_country) FROM t
UNION ALL SELECT 'income', count(income), NULL, NULL, NULL, NULL, min(income), max(income) FROM t
