-- uses: ordered_dataset
SELECT ordinal - greatest(n_rows - 150000, 0) AS ordinal, ticker, trade_date, ret_1d_ahead,
       target_1d_top50
FROM ordered_dataset
WHERE ordinal >= n_rows - 150000
