-- uses: load_prices
WITH filled AS (
    SELECT ticker, trade_date,
           last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS v
    FROM load_prices
)
SELECT ticker, trade_date,
       CASE WHEN min(v) OVER w < max(v) OVER w
            THEN (v - avg(v) OVER w) / stddev_samp(v) OVER w END AS volume_z
FROM filled
WHERE trade_date >= '2018-01-01'
WINDOW w AS (PARTITION BY ticker)
