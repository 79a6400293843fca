-- uses: pit_asof_panel
SELECT ticker, trade_date, net_income / nullif(revenue, 0) AS profit_margin,
       net_income / nullif(total_equity, 0) AS return_on_equity,
       total_debt / nullif(total_equity, 0) AS debt_to_equity,
       reported_eps / nullif(adj_close, 0) AS earnings_to_price,
       reported_eps / nullif(lag(reported_eps) OVER w, 0) - 1 AS eps_growth
FROM pit_asof_panel
WHERE trade_date >= '2018-01-01'
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
