-- Confusion counts, precision, recall and F1 per run at thresholds 0.00 .. 1.00 in steps of 0.05.
WITH d AS (
  SELECT run_id, row_no, label, probability FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
r AS (SELECT * FROM d WHERE label IS NOT NULL AND probability IS NOT NULL),
t AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(0, 21) AS s(k)),
c AS (
  SELECT r.run_id, t.threshold,
         CAST(count_if(label = 1.0 AND probability >= threshold) AS BIGINT) AS tp,
         CAST(count_if(label <> 1.0 AND probability >= threshold) AS BIGINT) AS fp,
         CAST(count_if(label = 1.0 AND probability < threshold) AS BIGINT) AS fn,
         CAST(count_if(label <> 1.0 AND probability < threshold) AS BIGINT) AS tn
  FROM r, t GROUP BY r.run_id, t.threshold),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM c)
SELECT run_id, threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
