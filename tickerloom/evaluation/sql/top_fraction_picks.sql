-- uses: ranked_scores
SELECT row_no, target_name, model_name, fold, ticker, trade_date, score, true_label,
       place AS score_rank
FROM ranked_scores
WHERE place <= greatest(1, group_size // 10)
