-- Each distinct score of a group, with the classes at it, at or above it, and in the whole group.
-- uses: ranked_scores
SELECT target_name, model_name, fold, score AS threshold,
       sum(true_label) AS positives, sum(1 - true_label) AS negatives,
       (sum(positives) OVER (g ORDER BY score DESC))::BIGINT AS true_positives,
       (sum(negatives) OVER (g ORDER BY score DESC))::BIGINT AS false_positives,
       sum(positives) OVER g AS all_positives, sum(negatives) OVER g AS all_negatives
FROM ranked_scores
GROUP BY target_name, model_name, fold, score
WINDOW g AS (PARTITION BY target_name, model_name, fold)
