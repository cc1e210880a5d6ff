-- Trapezoidal precision-recall area per run over descending distinct probabilities.
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability, scored_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
pts AS (SELECT run_id, probability AS t, count_if(label = 1.0) AS pos, count(*) AS cnt
        FROM d WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY run_id, probability),
cum AS (SELECT run_id, t,
               sum(pos) OVER w AS tp, sum(cnt) OVER w AS k,
               sum(pos) OVER (PARTITION BY run_id) AS total_pos
        FROM pts WINDOW w AS (PARTITION BY run_id ORDER BY t DESC ROWS UNBOUNDED PRECEDING)),
curve AS (SELECT run_id, total_pos, CAST(tp AS DOUBLE) / nullif(total_pos, 0) AS recall,
                 CAST(tp AS DOUBLE) / k AS precision,
                 row_number() OVER (PARTITION BY run_id ORDER BY t DESC) AS i
          FROM cum),
seg AS (SELECT run_id, total_pos, recall, precision,
               coalesce(lag(recall) OVER (PARTITION BY run_id ORDER BY i), 0.0) AS prev_recall,
               coalesce(lag(precision) OVER (PARTITION BY run_id ORDER BY i), precision) AS prev_precision
        FROM curve)
SELECT run_id,
       CASE WHEN max(total_pos) > 0
            THEN CAST(sum((recall - prev_recall) * (precision + prev_precision) / 2) AS DOUBLE) END AS area_under_pr
FROM seg GROUP BY run_id
