-- uses: ranked_scores
WITH standing AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
           avg(true_label) OVER down AS precision_here
    FROM ranked_scores
    WINDOW up AS (PARTITION BY target_name, model_name, fold ORDER BY score),
           down AS (PARTITION BY target_name, model_name, fold ORDER BY score DESC)
)
SELECT target_name, model_name, fold, count(*) AS n_rows,
       avg((prediction = true_label)::INT) AS accuracy,
       (avg(mean_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2)
           / nullif(sum(1 - true_label), 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS pr_auc,
       avg(true_label) FILTER (place <= greatest(1, group_size // 10)) AS precision_at_10,
       avg(true_label) FILTER (place <= greatest(1, group_size // 5)) AS precision_at_20
FROM standing
GROUP BY ALL
