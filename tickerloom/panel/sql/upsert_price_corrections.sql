-- uses: load_prices
SELECT ticker, trade_date,
       CASE WHEN isfinite(COLUMNS('_price|adj_close|volume'))
            THEN COLUMNS('_price|adj_close|volume') END,
       feed, correction_id, received_at
FROM (SELECT * FROM load_prices UNION ALL BY NAME SELECT * FROM price_corrections)
WHERE ticker IS NOT NULL AND trade_date BETWEEN '2010-01-01' AND '2024-12-31'
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY received_at DESC NULLS LAST, correction_id DESC) = 1
