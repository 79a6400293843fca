-- The archive's usable rows, each with its prediction and its place in its group.
SELECT *, (score >= 0.5)::INT AS prediction,
       row_number() OVER (g ORDER BY score DESC, trade_date DESC, ticker DESC, row_no DESC) AS place,
       count(*) OVER g AS group_size
FROM archived_scores
WHERE isfinite(score) AND true_label IN (0, 1)
WINDOW g AS (PARTITION BY target_name, model_name, fold)
