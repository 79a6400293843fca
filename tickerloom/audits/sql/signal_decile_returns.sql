-- uses: feature_values
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (d ORDER BY value) - 1) // count(*) OVER d)::INT AS decile
    FROM feature_values
    WHERE feature IN ('ret_1d', 'ret_5d', 'ret_20d', 'earnings_yield', 'book_to_price',
                      'sales_to_price', 'log_mktcap')
    WINDOW d AS (PARTITION BY feature, trade_date)
), days AS (
    SELECT feature, decile, trade_date, count(*) AS size, avg(ret_1d_ahead) AS day_return,
           sum(target_1d_top50) AS hits
    FROM placed
    GROUP BY ALL
)
SELECT feature AS signal_name, decile, sum(size)::BIGINT AS n_rows, count(*) AS n_dates,
       avg(day_return) AS mean_return, sum(hits) / sum(size) AS hit_rate
FROM days
GROUP BY ALL
