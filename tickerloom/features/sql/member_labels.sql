-- uses: forward_returns
SELECT ticker, trade_date, ret_1d_ahead,
       if(ret_1d_ahead > quantile_cont(ret_1d_ahead, 0.5) OVER d, 1, 0) AS target_1d_top50,
       if(ret_1d_ahead > quantile_cont(ret_1d_ahead, 0.9) OVER d, 1, 0) AS target_1d_top10,
       ret_5d_ahead,
       if(ret_5d_ahead > quantile_cont(ret_5d_ahead, 0.5) OVER d, 1, 0) AS target_5d_top50,
       if(ret_5d_ahead > quantile_cont(ret_5d_ahead, 0.9) OVER d, 1, 0) AS target_5d_top10
FROM forward_returns r
WHERE EXISTS (
    SELECT 1 FROM index_membership m
    WHERE m.ticker = r.ticker
      AND coalesce(added_on <= trade_date, true) AND coalesce(trade_date < removed_on, true))
WINDOW d AS (PARTITION BY trade_date)
