-- uses: outperformer_labels
SELECT ticker, trade_date,
       lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS label_date,
       ret_1d_ahead, target_1d_top50, target_1d_top10
FROM outperformer_labels
QUALIFY ret_1d_ahead IS NOT NULL
