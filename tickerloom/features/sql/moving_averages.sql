-- uses: feature_prices
SELECT ticker, trade_date,
       CASE WHEN count(adj_close) OVER w10 = 10 THEN avg(adj_close) OVER w10 END AS ma10,
       CASE WHEN count(adj_close) OVER w50 = 50 THEN avg(adj_close) OVER w50 END AS ma50,
       adj_close / nullif(ma10, 0) AS price_vs_ma10,
       adj_close / nullif(ma50, 0) AS price_vs_ma50
FROM feature_prices
WINDOW w10 AS (PARTITION BY ticker ORDER BY trade_date ROWS 9 PRECEDING),
       w50 AS (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING)
