-- uses: ranked_scores
SELECT target_name, model_name,
       (1 + len([edge FOR edge IN range(1, 10) IF score >= edge / 10]))::INT AS score_bin,
       count(*) AS n_rows, avg(score) AS mean_score, avg(true_label) AS positive_share,
       avg(pow(score - true_label, 2)) AS brier_score
FROM ranked_scores
GROUP BY ALL
