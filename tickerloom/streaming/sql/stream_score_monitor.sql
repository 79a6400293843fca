-- uses: ranked_scores
SELECT target_name, model_name, date_trunc('week', trade_date)::DATE AS week_start,
       count(*) FILTER (prediction = 1 AND true_label = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND true_label = 0) AS false_positives,
       count(*) FILTER (prediction = 0 AND true_label = 0) AS true_negatives,
       count(*) FILTER (prediction = 0 AND true_label = 1) AS false_negatives,
       avg((prediction = true_label)::INT) AS accuracy
FROM ranked_scores
GROUP BY ALL
