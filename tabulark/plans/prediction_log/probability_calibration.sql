-- Per run and probability tenth: rows, mean probability and positive rate, earliest delivery kept.
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1)
SELECT run_id, CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM d WHERE label IS NOT NULL AND probability IS NOT NULL
GROUP BY ALL
