-- uses: smoothed_prices
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT ticker, trade_date, day_no, averages[4] - averages[5] AS macd_line FROM smoothed_prices
), walk AS (
    SELECT *, macd_line AS macd_signal FROM lines WHERE day_no = 1
    UNION ALL
    SELECT l.*, coalesce(0.8 * macd_signal + 0.2 * l.macd_line, l.macd_line)
    FROM walk JOIN lines l ON l.ticker = walk.ticker AND l.day_no = walk.day_no + 1
)
SELECT ticker, trade_date, macd_line, macd_signal, macd_line - macd_signal AS macd_hist FROM walk
