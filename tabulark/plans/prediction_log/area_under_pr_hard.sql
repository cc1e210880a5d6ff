-- Precision-recall area of each run's hard predictions after keeping the earliest delivery.
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability, scored_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1), c AS (
  SELECT run_id, CAST(count(*) AS BIGINT) AS n,
         CAST(count_if(label = 1.0 AND prediction = 1.0) AS BIGINT) AS tp,
         CAST(count_if(label <> 1.0 AND prediction = 1.0) AS BIGINT) AS fp,
         CAST(count_if(label = 1.0 AND prediction <> 1.0) AS BIGINT) AS fn,
         CAST(count_if(label <> 1.0 AND prediction <> 1.0) AS BIGINT) AS tn
  FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id),
m AS (SELECT run_id, n, tp, fp, fn, tn, CAST(tp AS DOUBLE) / (tp + fn) AS r,
         CAST(fp AS DOUBLE) / (fp + tn) AS fpr, CAST(tp + fn AS DOUBLE) / n AS pi,
         CASE WHEN tp + fp = 0 THEN CAST(tp + fn AS DOUBLE) / n ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p FROM c)
SELECT run_id, CAST(CASE WHEN tp + fn = 0 THEN 0.0 WHEN fp + tn = 0 THEN 1.0 ELSE r * p + (1 - r) * (p + pi) / 2 END AS DOUBLE) AS area_under_pr FROM m
