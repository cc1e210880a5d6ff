-- Positive rate, lift and cumulative lift per run and tenth of rows ranked by probability.
WITH d AS (
  SELECT run_id, row_no, label, probability FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
r AS (
  SELECT run_id, label,
         row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, row_no ASC) AS rk,
         count(*) OVER (PARTITION BY run_id) AS n,
         count_if(label = 1.0) OVER (PARTITION BY run_id) AS p
  FROM d WHERE label IS NOT NULL AND probability IS NOT NULL),
g AS (
  SELECT run_id, CAST(floor((rk - 1) * 10 / n) + 1 AS INTEGER) AS decile,
         CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(label = 1.0) AS BIGINT) AS n_positive,
         max(n) AS n, max(p) AS p
  FROM r GROUP BY ALL)
SELECT run_id, decile, n_rows, n_positive, CAST(n_positive AS DOUBLE) / n_rows AS positive_rate,
       CASE WHEN p > 0 THEN (CAST(n_positive AS DOUBLE) / n_rows) / (CAST(p AS DOUBLE) / n) END AS lift,
       CASE WHEN p > 0 THEN (CAST(sum(n_positive) OVER w AS DOUBLE) / sum(n_rows) OVER w) / (CAST(p AS DOUBLE) / n) END AS cumulative_lift
FROM g WINDOW w AS (PARTITION BY run_id ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
