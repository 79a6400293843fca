-- One row per dataset row and feature.
-- uses: build_ml_dataset
SELECT * FROM build_ml_dataset
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (
    trade_date, ticker, ret_1d_ahead, target_1d_top50, target_1d_top10,
    ret_5d_ahead, target_5d_top50, target_5d_top10))::DOUBLE))
