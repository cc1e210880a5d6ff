-- Per run over raw rows: re-deliveries, NULLs, invalid values, late rows, registration.
SELECT s.run_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(DISTINCT row_no) AS BIGINT) AS n_redelivered,
       CAST(count_if(label IS NULL) AS BIGINT) AS n_null_label,
       CAST(count_if(prediction IS NULL) AS BIGINT) AS n_null_prediction,
       CAST(count_if((label IS NOT NULL AND label NOT IN (0.0, 1.0))
                  OR (prediction IS NOT NULL AND prediction NOT IN (0.0, 1.0))) AS BIGINT) AS n_bad_value,
       CAST(count_if(ingested_at > scored_at + INTERVAL 1 HOUR) AS BIGINT) AS n_late,
       s.run_id IN (SELECT run_id FROM model_runs) AS registered
FROM scored_rows s GROUP BY s.run_id
