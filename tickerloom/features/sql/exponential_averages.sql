-- uses: smoothed_prices
SELECT ticker, trade_date, averages[1] AS ema10, averages[2] AS ema20, averages[3] AS ema50
FROM smoothed_prices
