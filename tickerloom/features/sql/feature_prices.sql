-- The feature period's prices, each with its place in the ticker's history and the latest known price.
-- uses: load_prices
SELECT ticker, trade_date, adj_close, row_number() OVER w AS day_no,
       last_value(adj_close IGNORE NULLS) OVER w AS known_price
FROM load_prices
WHERE trade_date >= '2018-01-01'
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
