-- The 100 train rows with the highest capital gain, NULLs last in every key.
SELECT CAST(row_number() OVER (ORDER BY capital_gain DESC NULLS LAST, fnlwgt DESC NULLS LAST,
         age, workclass, education, education_num, marital_status, occupation, relationship,
         race, sex, capital_loss, hours_per_week, native_country, income) AS INTEGER) AS position, *
FROM census_train
ORDER BY position
LIMIT 100
