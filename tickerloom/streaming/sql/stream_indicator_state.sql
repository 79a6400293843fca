-- uses: feature_prices, trailing_returns, rolling_volatility, exponential_averages
-- uses: relative_strength, macd_indicator
SELECT ticker, trade_date, day_no AS n_days, adj_close, ret_1d, vol_20d, ema10, ema20, ema50, rsi_14,
       macd_line, macd_signal, macd_hist
FROM feature_prices
JOIN trailing_returns USING (ticker, trade_date)
JOIN rolling_volatility USING (ticker, trade_date)
JOIN exponential_averages USING (ticker, trade_date)
JOIN relative_strength USING (ticker, trade_date)
JOIN macd_indicator USING (ticker, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)
