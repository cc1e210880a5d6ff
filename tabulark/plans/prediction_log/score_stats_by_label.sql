-- Mean and sample stddev of probability per run and label after keeping the earliest delivery.
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability, scored_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1)
SELECT run_id, label, CAST(count(*) AS BIGINT) AS n, avg(probability) AS avg_probability,
       stddev_samp(probability) AS stddev_probability
FROM d GROUP BY run_id, label
