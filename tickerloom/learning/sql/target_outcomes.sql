-- One row per labelled row and target, with the forward return of the target's horizon.
-- uses: outperformer_labels
SELECT ticker, trade_date, target_name, true_label,
       if(target_name LIKE '%1d%', ret_1d_ahead, ret_5d_ahead) AS realized_return
FROM outperformer_labels UNPIVOT (true_label FOR target_name IN (COLUMNS('^target_')))
