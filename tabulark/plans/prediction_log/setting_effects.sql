-- Mean areas of scoring runs per model setting and value.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
c AS (
  SELECT run_id, CAST(count_if(label = 1 AND prediction = 1) AS DOUBLE) AS tp,
         CAST(count_if(label <> 1 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count_if(label = 1 AND prediction <> 1) AS DOUBLE) AS fn,
         CAST(count_if(label <> 1 AND prediction <> 1) AS DOUBLE) AS tn
  FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL),
m AS (
  SELECT run_id,
         CASE WHEN tp + fn = 0 THEN 0.0 WHEN fp + tn = 0 THEN 1.0
              ELSE (1 + tp / (tp + fn) - fp / (fp + tn)) / 2 END AS roc,
         CASE WHEN tp + fn = 0 THEN 0.0 WHEN fp + tn = 0 THEN 1.0
              ELSE tp / (tp + fn) * p + (1 - tp / (tp + fn)) * (p + (tp + fn) / (tp + fp + fn + tn)) / 2 END AS pr
  FROM (SELECT *, CASE WHEN tp + fp = 0 THEN (tp + fn) / (tp + fp + fn + tn) ELSE tp / (tp + fp) END AS p FROM c)),
s AS (
  UNPIVOT (SELECT run_id, model_name, dataset, CAST(params.max_iter AS DOUBLE) AS max_iter,
                  CAST(params.num_trees AS DOUBLE) AS num_trees, CAST(params.max_depth AS DOUBLE) AS max_depth,
                  params.step_size AS step_size, params.smoothing AS smoothing, params.reg_param AS reg_param
           FROM model_runs)
  ON max_iter, num_trees, max_depth, step_size, smoothing, reg_param INTO NAME setting VALUE value)
SELECT model_name, dataset, setting, value, count(*) AS n_runs,
       avg(roc) AS mean_area_under_roc, avg(pr) AS mean_area_under_pr
FROM s JOIN m USING (run_id) GROUP BY ALL
