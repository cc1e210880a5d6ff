-- The newest model fitted for each scored record's dataset by the time of scoring.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
s AS (SELECT d.run_id, row_no, scored_at, dataset, fitted_at FROM d JOIN model_runs USING (run_id)),
n AS (
  SELECT s.run_id, s.row_no, arg_max(m.run_id, (m.fitted_at, m.run_id)) AS newest_run_id,
         max(m.fitted_at) AS newest_fitted_at
  FROM s JOIN model_runs m ON m.dataset = s.dataset AND m.fitted_at <= s.scored_at GROUP BY ALL)
SELECT run_id, row_no, scored_at, newest_run_id, newest_fitted_at,
       coalesce(newest_fitted_at > fitted_at, false) AS outdated
FROM s LEFT JOIN n USING (run_id, row_no)
