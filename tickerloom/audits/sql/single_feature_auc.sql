-- uses: feature_values
WITH ranked AS (
    SELECT feature, COLUMNS('^target_'), (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
    FROM feature_values
    WINDOW w AS (PARTITION BY feature ORDER BY value)
)
SELECT target_name, feature, sum(true_label)::BIGINT AS n_positive,
       sum(1 - true_label)::BIGINT AS n_negative,
       (avg(mean_rank) FILTER (true_label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc
FROM ranked UNPIVOT (true_label FOR target_name IN (COLUMNS('^target_')))
GROUP BY target_name, feature
