-- Exponential averages with spans 10, 20, 50, 12 and 26, stepping through each history row by row.
-- uses: feature_prices
WITH RECURSIVE walk AS (
    SELECT ticker, trade_date, day_no, 0 AS gap,
           [adj_close, adj_close, adj_close, adj_close, adj_close] AS averages
    FROM feature_prices
    WHERE day_no = 1
    UNION ALL
    SELECT p.ticker, p.trade_date, p.day_no, if(adj_close IS NULL, gap + 1, 0),
           list_transform([2 / 11, 2 / 21, 2 / 51, 2 / 13, 2 / 27], lambda a, i: coalesce(
               averages[i] + (adj_close - averages[i]) * a / (pow(1 - a, gap + 1) + a),
               averages[i], adj_close))
    FROM walk JOIN feature_prices p ON p.ticker = walk.ticker AND p.day_no = walk.day_no + 1
)
SELECT ticker, trade_date, day_no, averages FROM walk
