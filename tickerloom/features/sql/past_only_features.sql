-- uses: load_prices
SELECT ticker, trade_date,
       CASE WHEN min(volume) OVER w < max(volume) OVER w
            THEN (volume - avg(volume) OVER w) / stddev_samp(volume) OVER w END AS volume_z,
       min(adj_close) OVER y AS low_52w, max(adj_close) OVER y AS high_52w,
       (adj_close - low_52w) / nullif(high_52w - low_52w, 0) AS price_pos_in_52w
FROM load_prices
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
       y AS (PARTITION BY ticker ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING)
QUALIFY trade_date >= '2018-01-01'
