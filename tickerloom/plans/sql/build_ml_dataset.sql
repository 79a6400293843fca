-- uses: outperformer_labels, trailing_returns, rolling_volatility, moving_averages
-- uses: exponential_averages, relative_strength, macd_indicator, volume_zscore
-- uses: fundamental_ratios, sector_zscores, global_ranks, calendar_features
WITH candidates AS (
    SELECT trade_date, ticker, * EXCLUDE (trade_date, ticker, ma10, ma50, sector)
    FROM outperformer_labels
    JOIN trailing_returns USING (ticker, trade_date)
    JOIN rolling_volatility USING (ticker, trade_date)
    JOIN moving_averages USING (ticker, trade_date)
    JOIN exponential_averages USING (ticker, trade_date)
    JOIN relative_strength USING (ticker, trade_date)
    JOIN macd_indicator USING (ticker, trade_date)
    JOIN volume_zscore USING (ticker, trade_date)
    JOIN fundamental_ratios USING (ticker, trade_date)
    JOIN sector_zscores USING (ticker, trade_date)
    JOIN global_ranks USING (ticker, trade_date)
    JOIN calendar_features USING (ticker, trade_date)
)
SELECT * FROM candidates WHERE COLUMNS(*) IS NOT NULL
