-- uses: load_prices
SELECT *
FROM load_prices
JOIN (SELECT ticker, trade_date, count(*) AS n_versions FROM daily_prices GROUP BY ALL)
     USING (ticker, trade_date)
