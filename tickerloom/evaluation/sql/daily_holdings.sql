-- The last next-day score of each model, date and ticker, and whether it is in the date's best tenth.
WITH standing AS (
    SELECT * FROM archived_scores
    WHERE isfinite(score) AND target_name IN ('target_1d_top50', 'target_1d_top10')
    QUALIFY row_no = max(row_no) OVER (PARTITION BY target_name, model_name, trade_date, ticker)
)
SELECT *, row_number() OVER (d ORDER BY score DESC, ticker DESC)
              <= greatest(1, count(*) OVER d // 10) AS selected
FROM standing
WINDOW d AS (PARTITION BY target_name, model_name, trade_date)
