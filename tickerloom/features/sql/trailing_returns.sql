-- uses: feature_prices
SELECT ticker, trade_date,
       known_price / nullif(lag(known_price, 1) OVER w, 0) - 1 AS ret_1d,
       known_price / nullif(lag(known_price, 5) OVER w, 0) - 1 AS ret_5d,
       known_price / nullif(lag(known_price, 20) OVER w, 0) - 1 AS ret_20d
FROM feature_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
