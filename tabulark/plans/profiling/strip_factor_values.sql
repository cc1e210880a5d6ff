-- Test rows with blanks and dots stripped from both ends of every string value.
SELECT age, trim(workclass, ' .') AS workclass, fnlwgt, trim(education, ' .') AS education,
       education_num, trim(marital_status, ' .') AS marital_status,
       trim(occupation, ' .') AS occupation, trim(relationship, ' .') AS relationship,
       trim(race, ' .') AS race, trim(sex, ' .') AS sex, capital_gain, capital_loss,
       hours_per_week, trim(native_country, ' .') AS native_country, trim(income, ' .') AS income
FROM census_test
