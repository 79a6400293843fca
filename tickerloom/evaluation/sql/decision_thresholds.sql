-- uses: ranked_scores
WITH history AS (
    SELECT f.target_name, f.model_name, f.fold, s.score AS threshold,
           (sum(count(*)) OVER g)::BIGINT AS n_history,
           sum(sum(true_label)) OVER g AS n_positive,
           2 * sum(sum(true_label)) OVER (g ORDER BY score DESC)
               / (sum(count(*)) OVER (g ORDER BY score DESC) + n_positive) AS history_f1
    FROM (SELECT DISTINCT target_name, model_name, fold FROM ranked_scores) f
    JOIN ranked_scores s
        ON s.target_name = f.target_name AND s.model_name = f.model_name AND s.fold < f.fold
    GROUP BY f.target_name, f.model_name, f.fold, s.score
    WINDOW g AS (PARTITION BY f.target_name, f.model_name, f.fold)
), chosen AS (
    FROM history
    WHERE n_positive > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY target_name, model_name, fold ORDER BY history_f1 DESC, threshold DESC)
), tested AS (
    SELECT target_name, model_name, fold, n_history, threshold, history_f1, count(*) AS n_rows,
           count(*) FILTER (score >= threshold) AS n_flagged,
           count(*) FILTER (score >= threshold AND true_label = 1) AS hits,
           sum(true_label) AS positives, sum(prediction) AS default_flagged,
           sum(prediction * true_label) AS default_hits
    FROM chosen JOIN ranked_scores USING (target_name, model_name, fold)
    GROUP BY ALL
)
SELECT * EXCLUDE (hits, positives, default_flagged, default_hits),
       hits / greatest(n_flagged, 1) AS test_precision,
       hits / greatest(positives, 1) AS test_recall,
       2 * hits / greatest(n_flagged + positives, 1) AS test_f1,
       2 * default_hits / greatest(default_flagged + positives, 1) AS default_f1
FROM tested
