-- Confusion counts per run after keeping the earliest delivery, plus uncountable rows.
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability, scored_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1)
SELECT run_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(label IS NULL) AS BIGINT) AS n_null_label,
       CAST(count_if(label IS NOT NULL AND prediction IS NULL) AS BIGINT) AS n_null_prediction,
       CAST(count_if(label = 1.0 AND prediction = 1.0) AS BIGINT) AS tp,
       CAST(count_if(label <> 1.0 AND prediction = 1.0) AS BIGINT) AS fp,
       CAST(count_if(label = 1.0 AND prediction <> 1.0) AS BIGINT) AS fn,
       CAST(count_if(label <> 1.0 AND prediction <> 1.0) AS BIGINT) AS tn
FROM d GROUP BY run_id
