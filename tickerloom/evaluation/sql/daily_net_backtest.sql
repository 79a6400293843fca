-- uses: daily_holdings
WITH days AS (
    SELECT target_name, model_name, trade_date, list(ticker) AS held,
           coalesce(avg(realized_return) FILTER (isfinite(realized_return)), 0) AS gross_return
    FROM daily_holdings
    WHERE selected
    GROUP BY ALL
), trades AS (
    SELECT target_name, model_name, trade_date, len(held) AS n_selected,
           coalesce(len(list_intersect(held, before)), 0) AS n_held_over,
           coalesce((len(held) - n_held_over) / len(held) + (len(before) - n_held_over) / len(before)
                    + n_held_over * abs(1 / len(held) - 1 / len(before)), 1) AS traded_share,
           gross_return - 0.001 * traded_share AS net_return
    FROM (SELECT *, lag(held) OVER (PARTITION BY target_name, model_name ORDER BY trade_date) AS before
          FROM days)
), grown AS (
    SELECT *, product(1 + net_return) OVER w AS net_growth
    FROM trades
    WINDOW w AS (PARTITION BY target_name, model_name ORDER BY trade_date)
)
SELECT *, 1 - net_growth / greatest(1, max(net_growth) OVER so_far) AS drawdown
FROM grown
WINDOW so_far AS (PARTITION BY target_name, model_name ORDER BY trade_date)
