-- uses: walk_forward_folds, target_outcomes, trailing_returns
WITH scored AS (
    SELECT target_name, fold, ticker, trade_date, true_label,
           unnest(['momentum', 'buy_hold']) AS model_name, unnest([ret_1d, 1]) AS score
    FROM walk_forward_folds
    JOIN target_outcomes USING (ticker, trade_date)
    JOIN trailing_returns USING (ticker, trade_date)
    WHERE fold_role = 'test'
), standing AS (
    SELECT *, count(*) OVER g AS group_size,
           row_number() OVER (g ORDER BY score DESC, trade_date DESC, ticker DESC) AS place,
           (rank() OVER (g ORDER BY score) + count(*) OVER (g ORDER BY score)) / 2 AS mean_rank,
           avg(true_label) OVER (g ORDER BY score DESC) AS precision_here
    FROM scored
    WINDOW g AS (PARTITION BY target_name, model_name, fold)
)
SELECT target_name, model_name, fold, count(*) AS n_test,
       avg(((score > 0)::INT = true_label)::INT) AS accuracy,
       (avg(mean_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2)
           / nullif(sum(1 - true_label), 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS pr_auc,
       avg(true_label) FILTER (place <= greatest(1, group_size // 10)) AS precision_at_10,
       avg(true_label) FILTER (place <= greatest(1, group_size // 5)) AS precision_at_20
FROM standing
GROUP BY ALL
