-- uses: load_prices, load_pit_attributes
SELECT p.ticker, p.trade_date, adj_close, a.trade_date AS known_on,
       (p.trade_date - a.trade_date)::INT AS age_days,
       reported_eps, revenue, net_income, total_debt, total_equity, remark
FROM load_prices p
ASOF LEFT JOIN load_pit_attributes a ON p.ticker = a.ticker AND p.trade_date >= a.trade_date
