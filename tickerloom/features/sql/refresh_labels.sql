-- uses: upsert_price_corrections, outperformer_labels
WITH prices AS (
    SELECT ticker, trade_date,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS price
    FROM upsert_price_corrections
    WHERE trade_date >= '2018-01-01'
), returns AS (
    SELECT ticker, trade_date,
           lead(price, 1) OVER w / nullif(price, 0) - 1 AS ret_1d_ahead,
           lead(price, 5) OVER w / nullif(price, 0) - 1 AS ret_5d_ahead
    FROM prices
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), corrected AS (
    SELECT ticker, trade_date, ret_1d_ahead,
           if(ret_1d_ahead > quantile_cont(ret_1d_ahead, 0.5) OVER d, 1, 0) AS target_1d_top50,
           if(ret_1d_ahead > quantile_cont(ret_1d_ahead, 0.9) OVER d, 1, 0) AS target_1d_top10,
           ret_5d_ahead,
           if(ret_5d_ahead > quantile_cont(ret_5d_ahead, 0.5) OVER d, 1, 0) AS target_5d_top50,
           if(ret_5d_ahead > quantile_cont(ret_5d_ahead, 0.9) OVER d, 1, 0) AS target_5d_top10
    FROM returns
    WINDOW d AS (PARTITION BY trade_date)
)
SELECT c.ticker, c.trade_date, if(o.ticker IS NULL, 'inserted', 'relabelled') AS change_kind,
       coalesce(abs(c.target_1d_top50 - o.target_1d_top50) + abs(c.target_1d_top10 - o.target_1d_top10)
              + abs(c.target_5d_top50 - o.target_5d_top50) + abs(c.target_5d_top10 - o.target_5d_top10),
                0) AS n_flipped,
       c.* EXCLUDE (ticker, trade_date)
FROM corrected c
LEFT JOIN outperformer_labels o ON c.ticker = o.ticker AND c.trade_date = o.trade_date
WHERE o.ticker IS NULL OR n_flipped > 0
