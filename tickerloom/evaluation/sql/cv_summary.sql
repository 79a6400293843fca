-- uses: fold_metrics
WITH exact AS (
    SELECT target_name, model_name, count(*)::INT AS n_folds,
           avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
           avg(roc_auc) AS roc_auc_mean, stddev_samp(roc_auc) AS roc_auc_std,
           avg(pr_auc) AS pr_auc_mean, stddev_samp(pr_auc) AS pr_auc_std,
           avg(precision_at_10) AS precision_at_10_mean,
           stddev_samp(precision_at_10) AS precision_at_10_std,
           avg(precision_at_20) AS precision_at_20_mean,
           stddev_samp(precision_at_20) AS precision_at_20_std
    FROM fold_metrics
    GROUP BY ALL
)
SELECT target_name, model_name, n_folds, round_even(COLUMNS('_(mean|std)$'), 3) FROM exact
