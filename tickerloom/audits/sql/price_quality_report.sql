-- uses: load_prices
WITH lines AS (
    SELECT ticker, count(*) AS n_lines, count(*) FILTER (trade_date IS NULL) AS n_undated,
           count(*) FILTER (trade_date NOT BETWEEN '2010-01-01' AND '2024-12-31') AS n_out_of_range
    FROM daily_prices
    WHERE ticker IS NOT NULL
    GROUP BY ALL
), kept AS (
    SELECT *, market_day - lag(market_day) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS gap
    FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS market_day FROM load_prices)
)
SELECT ticker, n_lines, n_undated, n_out_of_range,
       n_lines - n_undated - n_out_of_range - count(trade_date) AS n_replaced,
       count(trade_date) AS n_kept, count(trade_date) - count(adj_close) AS n_missing_price,
       count(*) FILTER (adj_close <= 0) AS n_nonpositive_price,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       coalesce(sum(gap), 0)::BIGINT AS n_missing_days, coalesce(max(gap), 0) AS longest_gap
FROM lines LEFT JOIN kept USING (ticker)
GROUP BY ticker, n_lines, n_undated, n_out_of_range
