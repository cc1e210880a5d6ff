WITH kept AS (
    SELECT * FROM scored_rows
    QUALIFY row_number() OVER (
        PARTITION BY run_id, row_no
        ORDER BY ingested_at, prediction NULLS LAST, label NULLS LAST,
                 probability NULLS LAST, scored_at NULLS LAST) = 1
), months AS (
    SELECT run_id, CAST(date_trunc('month', scored_at) AS DATE) AS month, count(*) AS n,
           avg(probability) - avg(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS gap
    FROM kept
    WHERE label IS NOT NULL AND probability IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, min(month) AS first_month, max(month) AS last_month,
       arg_min(n, month) AS n_first, arg_max(n, month) AS n_last,
       arg_min(gap, month) AS gap_first, arg_max(gap, month) AS gap_last,
       arg_max(gap, month) - arg_min(gap, month) AS drift
FROM months
GROUP BY run_id
