-- uses: ordered_dataset
SELECT ordinal, ticker, trade_date, COLUMNS('_ahead$|^target_'),
       [*COLUMNS(* EXCLUDE (
           ordinal, n_rows, trade_date, ticker, ret_1d_ahead, target_1d_top50, target_1d_top10,
           ret_5d_ahead, target_5d_top50, target_5d_top10))] AS features
FROM ordered_dataset
