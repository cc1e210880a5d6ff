-- Typed records of the well-formed extract lines, named by position.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM census_lines),
f AS (
  SELECT file_name, line_no, text, string_split(text, ',') AS parts FROM l
  WHERE NOT starts_with(text, '|') AND text <> ''),
c AS (
  SELECT *, CASE
    WHEN len(parts) <> 15 THEN 'field_count'
    WHEN NOT ((trim(parts[1]) = '' OR (regexp_full_match(trim(parts[1]), '^[+-]?[0-9]+$') AND TRY_CAST(trim(parts[1]) AS INTEGER) IS NOT NULL))
          AND (trim(parts[3]) = '' OR regexp_full_match(trim(parts[3]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[5]) = '' OR regexp_full_match(trim(parts[5]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[11]) = '' OR regexp_full_match(trim(parts[11]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[12]) = '' OR regexp_full_match(trim(parts[12]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
          AND (trim(parts[13]) = '' OR regexp_full_match(trim(parts[13]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'bad_number'
  END AS reason FROM f)
SELECT CASE WHEN contains(file_name, '_train_') THEN 'train' ELSE 'test' END AS split,
       file_name, line_no,
       CAST(nullif(trim(parts[1]), '') AS INTEGER) AS age,
       CASE WHEN parts[2] <> '' THEN parts[2] END AS workclass, CAST(nullif(trim(parts[3]), '') AS DOUBLE) AS fnlwgt, CASE WHEN parts[4] <> '' THEN parts[4] END AS education, CAST(nullif(trim(parts[5]), '') AS DOUBLE) AS education_num,
       CASE WHEN parts[6] <> '' THEN parts[6] END AS marital_status, CASE WHEN parts[7] <> '' THEN parts[7] END AS occupation, CASE WHEN parts[8] <> '' THEN parts[8] END AS relationship, CASE WHEN parts[9] <> '' THEN parts[9] END AS race,
       CASE WHEN parts[10] <> '' THEN parts[10] END AS sex, CAST(nullif(trim(parts[11]), '') AS DOUBLE) AS capital_gain, CAST(nullif(trim(parts[12]), '') AS DOUBLE) AS capital_loss, CAST(nullif(trim(parts[13]), '') AS DOUBLE) AS hours_per_week,
       CASE WHEN parts[14] <> '' THEN parts[14] END AS native_country, CASE WHEN parts[15] <> '' THEN parts[15] END AS income
FROM c WHERE reason IS NULL
