-- Records of each run scored while another run of the same model was active.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
s AS (SELECT d.run_id, model_name, scored_at FROM d JOIN model_runs USING (run_id)),
a AS (SELECT run_id AS other_run_id, model_name, min(scored_at) AS f, max(scored_at) AS t FROM s GROUP BY ALL)
SELECT run_id, other_run_id, count(*) AS n_rows, min(scored_at) AS first_at, max(scored_at) AS last_at
FROM s JOIN a ON a.model_name = s.model_name AND run_id <> other_run_id AND scored_at BETWEEN f AND t
GROUP BY ALL
