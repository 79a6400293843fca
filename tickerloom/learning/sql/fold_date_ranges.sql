-- uses: walk_forward_folds
SELECT fold, fold_role, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
FROM walk_forward_folds
GROUP BY ALL
