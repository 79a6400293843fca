-- uses: feature_prices
SELECT ticker, trade_date,
       CASE WHEN count(change) OVER w = 14
            THEN 100 * sum(greatest(change, 0)) OVER w / nullif(sum(abs(change)) OVER w, 0)
       END AS rsi_14
FROM (SELECT *, adj_close - lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS change
      FROM feature_prices)
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS 13 PRECEDING)
