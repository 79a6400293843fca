-- uses: clean_panel, pit_asof_panel
WITH pairs AS (
    SELECT year(trade_date)::INT AS trade_year,
           unnest(['reported_eps', 'revenue', 'net_income', 'total_debt', 'total_equity']) AS attribute_name,
           unnest([a.reported_eps, a.revenue, a.net_income, a.total_debt, a.total_equity]) AS known,
           unnest([c.reported_eps, c.revenue, c.net_income, c.total_debt, c.total_equity]) AS joined
    FROM clean_panel c JOIN pit_asof_panel a USING (ticker, trade_date)
)
SELECT trade_year, attribute_name, count(*) AS n_rows, count(*) FILTER (known IS NULL) AS n_unknown,
       count(*) FILTER (known IS NOT NULL AND joined IS NULL) AS n_lost,
       count(*) FILTER (known = joined) AS n_same, count(*) FILTER (known <> joined) AS n_outdated
FROM pairs
GROUP BY ALL
