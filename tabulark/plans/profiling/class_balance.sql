-- Rows per split and cleaned income, with the train index of the value as label.
WITH c AS (
  SELECT 'train' AS split, trim(income, ' .') AS income, count(*) AS n FROM census_train GROUP BY 2
  UNION ALL
  SELECT 'test', trim(income, ' .'), count(*) FROM census_test GROUP BY 2
), labels AS (
  SELECT income, CAST(row_number() OVER (ORDER BY n DESC, income ASC) - 1 AS DOUBLE) AS label
  FROM c WHERE split = 'train' AND income IS NOT NULL
)
SELECT c.split, c.income, CAST(c.n AS BIGINT) AS n, labels.label
FROM c LEFT JOIN labels ON c.income = labels.income
