-- uses: ranked_scores
SELECT target_name, model_name, fold, 0.1::DOUBLE AS top_k, count(*) AS n_rows,
       count(*) FILTER (selected) AS n_selected,
       avg(realized_return) FILTER (selected AND isfinite(realized_return)) AS strategy_mean_return,
       avg(realized_return) FILTER (isfinite(realized_return)) AS market_mean_return
FROM (SELECT *, place <= greatest(1, group_size // 10) AS selected FROM ranked_scores)
GROUP BY ALL
