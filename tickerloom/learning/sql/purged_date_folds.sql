-- uses: build_ml_dataset, feature_prices
WITH calendar AS (
    SELECT list(DISTINCT trade_date ORDER BY trade_date) AS dates, len(dates) // 4 AS n_test
    FROM build_ml_dataset
), bounds AS (
    SELECT fold, dates[len(dates) - (4 - fold) * n_test + 1] AS first_test,
           dates[len(dates) - (3 - fold) * n_test] AS last_test
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM calendar WHERE n_test > 0)
), settled AS (
    SELECT ticker, trade_date,
           lead(trade_date, 5) OVER (PARTITION BY ticker ORDER BY trade_date) AS label_date
    FROM feature_prices
)
SELECT fold, ticker, trade_date, label_date,
       CASE WHEN trade_date >= first_test THEN 'test'
            WHEN label_date < first_test THEN 'train'
            ELSE 'purged' END AS fold_role
FROM build_ml_dataset JOIN settled USING (ticker, trade_date) JOIN bounds ON trade_date <= last_test
