-- How each run's predictions differ from those of the run fitted before it for the same dataset.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
c AS (SELECT * FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL),
p AS (
  SELECT * FROM (
    SELECT run_id, lag(run_id) OVER (PARTITION BY dataset ORDER BY fitted_at, run_id) AS previous_run_id
    FROM model_runs) WHERE previous_run_id IS NOT NULL),
n AS (SELECT p.run_id AS pair, c.* FROM p JOIN c ON c.run_id = p.run_id),
o AS (SELECT p.run_id AS pair, c.* FROM p JOIN c ON c.run_id = p.previous_run_id),
r AS (
  SELECT coalesce(n.pair, o.pair) AS run_id, n.prediction AS now, o.prediction AS before,
         n.prediction = n.label AS right_now, o.prediction = o.label AS right_before
  FROM n FULL JOIN o ON n.pair = o.pair AND n.row_no = o.row_no)
SELECT p.run_id, previous_run_id,
       count_if(now IS NOT NULL AND before IS NOT NULL) AS n_common,
       count_if(now IS NOT NULL AND before IS NULL) AS n_only_run,
       count_if(now IS NULL AND before IS NOT NULL) AS n_only_previous,
       count_if(now <> before) AS n_changed,
       count_if(right_now AND NOT right_before) AS n_mended,
       count_if(NOT right_now AND right_before) AS n_broken
FROM p LEFT JOIN r ON r.run_id = p.run_id GROUP BY ALL
