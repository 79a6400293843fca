-- uses: forward_returns
SELECT trade_date, horizon, count(*) AS n_returns,
       quantile_cont(value, 0.5) AS median_return, quantile_cont(value, 0.9) AS q90_return
FROM (SELECT trade_date, unnest([1, 5]) AS horizon, unnest([ret_1d_ahead, ret_5d_ahead]) AS value
      FROM forward_returns)
WHERE value IS NOT NULL
GROUP BY ALL
