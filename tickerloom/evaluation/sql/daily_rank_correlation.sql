WITH ranked AS (
    SELECT target_name, model_name, trade_date,
           rank() OVER (d ORDER BY score) + count(*) OVER (d ORDER BY score) AS x,
           rank() OVER (d ORDER BY realized_return) + count(*) OVER (d ORDER BY realized_return) AS y
    FROM archived_scores
    WHERE isfinite(score) AND isfinite(realized_return)
    WINDOW d AS (PARTITION BY target_name, model_name, trade_date)
)
SELECT target_name, model_name, trade_date, count(*) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ranked
GROUP BY ALL
