WITH numbered AS (
    SELECT row_number() OVER () AS row_id, * FROM census_train
), numbers AS (
    SELECT row_id, column_name, value
    FROM (UNPIVOT (SELECT row_id, age::DOUBLE AS age, fnlwgt::DOUBLE AS fnlwgt, education_num::DOUBLE AS education_num, capital_gain::DOUBLE AS capital_gain, capital_loss::DOUBLE AS capital_loss, hours_per_week::DOUBLE AS hours_per_week FROM numbered)
          ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE value)
), strings AS (
    SELECT row_id, column_name, trim(value, ' .') AS value
    FROM (UNPIVOT (SELECT row_id, workclass, education, marital_status, occupation, relationship, race, sex, native_country, income FROM numbered)
          ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE value)
), places AS (
    SELECT column_name, ordinal_position AS place
    FROM (SELECT unnest(['age', 'workclass', 'fnlwgt', 'education', 'education_num', 'marital_status', 'occupation', 'relationship', 'race', 'sex', 'capital_gain', 'capital_loss', 'hours_per_week', 'native_country', 'income']) AS column_name,
                 generate_subscripts(['age', 'workclass', 'fnlwgt', 'education', 'education_num', 'marital_status', 'occupation', 'relationship', 'race', 'sex', 'capital_gain', 'capital_loss', 'hours_per_week', 'native_country', 'income'], 1) AS ordinal_position)
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b
    FROM places a JOIN places b ON a.place < b.place
), correlations AS (
    SELECT a.column_name AS x, b.column_name AS y, 'correlation' AS measure, count(*) AS n,
           CASE WHEN least(count(DISTINCT a.value), count(DISTINCT b.value)) > 1 THEN corr(a.value, b.value) END AS strength
    FROM numbers a JOIN numbers b USING (row_id) GROUP BY ALL
), cells AS (
    SELECT a.column_name AS x, b.column_name AS y, a.value AS a, b.value AS b, count(*) AS n
    FROM strings a JOIN strings b USING (row_id) WHERE a.column_name <> b.column_name GROUP BY ALL
), expected AS (
    SELECT *, sum(n) OVER (PARTITION BY x, y, a)::DOUBLE * sum(n) OVER (PARTITION BY x, y, b) AS product FROM cells
), contingencies AS (
    SELECT x, y, 'cramers_v' AS measure, sum(n)::BIGINT AS n,
           CASE WHEN least(count(DISTINCT a), count(DISTINCT b)) > 1
                THEN sqrt(greatest(sum(n::DOUBLE * n / product) - 1, 0) / (least(count(DISTINCT a), count(DISTINCT b)) - 1)) END AS strength
    FROM expected GROUP BY x, y
), valued AS (
    SELECT s.column_name AS x, m.column_name AS y, s.value AS level, m.value,
           avg(m.value) OVER (PARTITION BY s.column_name, m.column_name, s.value) AS level_mean,
           avg(m.value) OVER (PARTITION BY s.column_name, m.column_name) AS mean
    FROM strings s JOIN numbers m USING (row_id)
), ratios AS (
    SELECT x, y, 'correlation_ratio' AS measure, count(*) AS n,
           CASE WHEN least(count(DISTINCT level), count(DISTINCT value)) > 1
                THEN sqrt(sum((level_mean - mean) ** 2) / sum((value - mean) ** 2)) END AS strength
    FROM valued GROUP BY x, y
), measured AS (
    SELECT * FROM correlations UNION ALL SELECT * FROM contingencies UNION ALL SELECT * FROM ratios
    UNION ALL SELECT y, x, measure, n, strength FROM ratios
)
SELECT column_a, column_b, measure, n, strength
FROM pairs JOIN measured ON x = column_a AND y = column_b
