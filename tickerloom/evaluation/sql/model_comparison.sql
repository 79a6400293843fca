-- uses: ranked_scores
WITH standing AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM ranked_scores
    WINDOW w AS (PARTITION BY target_name, model_name, trade_date ORDER BY score)
), days AS (
    SELECT target_name, model_name, trade_date,
           (avg(mean_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2)
               / nullif(sum(1 - true_label), 0) AS roc_auc
    FROM standing
    GROUP BY ALL
), gaps AS (
    SELECT target_name, m.model_name, r.model_name AS rival_name, m.roc_auc - r.roc_auc AS gap
    FROM days m JOIN days r USING (target_name, trade_date)
    WHERE m.model_name < r.model_name AND gap IS NOT NULL
)
SELECT target_name, model_name, rival_name, count(*) AS n_dates,
       count(*) FILTER (gap > 1e-12) AS n_wins, count(*) FILTER (gap < -1e-12) AS n_losses,
       avg(gap) AS mean_gap,
       CASE WHEN stddev_samp(gap) >= 1e-12 THEN avg(gap) * sqrt(count(*)) / stddev_samp(gap) END AS t_value
FROM gaps
GROUP BY ALL
