SELECT ticker, trade_date, line_no,
       CASE WHEN isfinite(COLUMNS('_price|adj_close|volume'))
            THEN COLUMNS('_price|adj_close|volume') END,
       feed
FROM daily_prices
WHERE ticker IS NOT NULL AND trade_date BETWEEN '2010-01-01' AND '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_no DESC) = 1
