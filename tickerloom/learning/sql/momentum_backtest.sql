-- uses: target_outcomes, trailing_returns
WITH ranked AS (
    SELECT *, row_number() OVER (g ORDER BY ret_1d DESC, trade_date DESC, ticker DESC)
                  <= greatest(1, count(*) OVER g // 10) AS selected
    FROM target_outcomes JOIN trailing_returns USING (ticker, trade_date)
    WHERE ret_1d IS NOT NULL AND realized_return IS NOT NULL
    WINDOW g AS (PARTITION BY target_name)
)
SELECT target_name, count(*) AS n_rows, count(*) FILTER (selected) AS n_selected,
       avg(true_label) FILTER (selected) AS precision_at_10,
       avg(realized_return) FILTER (selected) AS strategy_mean_return,
       avg(realized_return) AS market_mean_return
FROM ranked
GROUP BY ALL
