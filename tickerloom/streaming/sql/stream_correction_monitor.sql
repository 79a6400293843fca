-- uses: load_snapshot
WITH once AS (
    SELECT DISTINCT correction_id, make_timestamp(epoch_us(received_at))::DATE AS received_on,
           ticker, trade_date,
           coalesce(ticker IS NOT NULL AND trade_date BETWEEN '2010-01-01' AND '2024-12-31', false) AS usable
    FROM price_corrections
)
SELECT received_on, coalesce(sector, '(unknown)') AS sector, count(*) AS n_corrections,
       count(*) FILTER (NOT usable) AS n_ignored, count(DISTINCT ticker) FILTER (usable) AS n_tickers,
       min(trade_date) FILTER (usable) AS oldest_date, max(trade_date) FILTER (usable) AS newest_date
FROM once LEFT JOIN load_snapshot USING (ticker)
GROUP BY ALL
