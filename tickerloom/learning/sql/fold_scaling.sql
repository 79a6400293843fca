-- uses: walk_forward_folds, feature_values
WITH cells AS (
    SELECT fold, fold_role, feature, value
    FROM walk_forward_folds JOIN feature_values USING (ticker, trade_date)
), scalers AS (
    SELECT fold, feature, favg(value) AS train_mean,
           if(min(value) < max(value), stddev_pop(value), 1) AS train_scale
    FROM cells
    WHERE fold_role = 'train'
    GROUP BY ALL
)
SELECT fold, feature, train_mean, train_scale,
       favg((value - train_mean) / train_scale) AS test_scaled_mean,
       stddev_pop((value - train_mean) / train_scale) AS test_scaled_std
FROM cells JOIN scalers USING (fold, feature)
WHERE fold_role = 'test'
GROUP BY ALL
