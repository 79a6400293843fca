-- uses: feature_prices
SELECT ticker, trade_date,
       lead(known_price, 1) OVER w / nullif(known_price, 0) - 1 AS ret_1d_ahead,
       lead(known_price, 5) OVER w / nullif(known_price, 0) - 1 AS ret_5d_ahead
FROM feature_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
