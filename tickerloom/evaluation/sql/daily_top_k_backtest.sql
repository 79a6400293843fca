-- uses: daily_holdings
SELECT target_name, model_name, trade_date, count(*) AS n_tickers,
       count(*) FILTER (selected) AS n_selected,
       avg(realized_return) FILTER (selected AND isfinite(realized_return)) AS strategy_return,
       avg(realized_return) FILTER (isfinite(realized_return)) AS market_return,
       product(1 + coalesce(strategy_return, 0)) OVER w AS strategy_growth,
       product(1 + coalesce(market_return, 0)) OVER w AS market_growth
FROM daily_holdings
GROUP BY target_name, model_name, trade_date
WINDOW w AS (PARTITION BY target_name, model_name ORDER BY trade_date)
