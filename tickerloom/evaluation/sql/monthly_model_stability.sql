-- uses: ranked_scores
WITH standing AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start FROM ranked_scores)
    WINDOW w AS (PARTITION BY target_name, model_name, month_start ORDER BY score)
), months AS (
    SELECT target_name, model_name, month_start, count(*) AS n_rows,
           avg(true_label) AS positive_share, avg((prediction = true_label)::INT) AS accuracy,
           (avg(mean_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2)
               / nullif(sum(1 - true_label), 0) AS roc_auc
    FROM standing
    GROUP BY ALL
)
SELECT m.*, m.roc_auc - earlier.roc_auc AS auc_change
FROM months m
LEFT JOIN months earlier
       ON (m.target_name, m.model_name) = (earlier.target_name, earlier.model_name)
      AND m.month_start = earlier.month_start + INTERVAL 1 MONTH
