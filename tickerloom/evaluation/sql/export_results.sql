-- uses: fold_metrics, cv_summary, top_k_backtest
WITH last_backtest AS (
    SELECT * FROM top_k_backtest
    WHERE model_name = 'boosted'
    QUALIFY fold = max(fold) OVER (PARTITION BY target_name)
)
SELECT 'metrics' AS result_name, target_name, model_name, fold, measure, measure_value
FROM fold_metrics UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS('accuracy|_auc|_at_')))
UNION ALL
SELECT 'summary', target_name, model_name, 0, measure, measure_value
FROM cv_summary UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS('_mean|_std')))
UNION ALL
SELECT 'backtest', target_name, model_name, fold, measure, measure_value
FROM last_backtest UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS('top_k|_return')))
