-- Mann-Whitney ROC area per run from mid-ranks of probability (ties one half).
WITH d AS (
  SELECT run_id, row_no, label, prediction, probability, scored_at, ingested_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_id, row_no
      ORDER BY ingested_at NULLS LAST, prediction NULLS LAST, label NULLS LAST,
               probability NULLS LAST, scored_at NULLS LAST) AS rn
    FROM scored_rows) WHERE rn = 1),
rows_ AS (SELECT run_id, probability, label = 1.0 AS is_pos FROM d
          WHERE label IS NOT NULL AND probability IS NOT NULL),
ranked AS (
  SELECT run_id, is_pos,
         (rank() OVER w + count(*) OVER (PARTITION BY run_id, probability) - 1 + rank() OVER w) / 2.0 AS mid_rank
  FROM rows_ WINDOW w AS (PARTITION BY run_id ORDER BY probability)),
s AS (SELECT run_id, count_if(is_pos) AS p, count_if(NOT is_pos) AS n,
             sum(CASE WHEN is_pos THEN mid_rank ELSE 0 END) AS rank_sum
      FROM ranked GROUP BY run_id)
SELECT run_id,
       CASE WHEN p > 0 AND n > 0 THEN CAST((rank_sum - p * (p + 1) / 2.0) / (p * n) AS DOUBLE) END AS area_under_roc
FROM s
