-- uses: walk_forward_folds, feature_values
WITH gaps AS (
    SELECT fold, feature,
           abs(sum(trains) OVER (f ORDER BY value) / sum(trains) OVER f
               - sum(1 - trains) OVER (f ORDER BY value) / sum(1 - trains) OVER f) AS gap
    FROM (SELECT *, (fold_role = 'train')::INT AS trains FROM walk_forward_folds)
    JOIN feature_values USING (ticker, trade_date)
    WINDOW f AS (PARTITION BY fold, feature)
)
SELECT fold, feature, max(gap) AS distance FROM gaps GROUP BY ALL
