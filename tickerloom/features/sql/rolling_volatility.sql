-- uses: trailing_returns
SELECT ticker, trade_date,
       CASE WHEN count(ret_1d) OVER w20 = 20 THEN stddev_samp(ret_1d) OVER w20 END AS vol_20d,
       CASE WHEN count(ret_1d) OVER w60 = 60 THEN stddev_samp(ret_1d) OVER w60 END AS vol_60d
FROM trailing_returns
WINDOW w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING),
       w60 AS (PARTITION BY ticker ORDER BY trade_date ROWS 59 PRECEDING)
