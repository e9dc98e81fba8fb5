-- ROC-AUC from the rank sum of the late flights, tied scores sharing their mean rank.
WITH ranked AS (
    SELECT model_step, is_delayed,
           rank() OVER (PARTITION BY model_step ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_step, probability) - 1) / 2 AS mean_rank
    FROM model_scores WHERE is_delayed IN (0, 1) AND probability BETWEEN 0 AND 1
),
judged AS (
    SELECT model_step, count(*) AS scored_rows, sum(is_delayed)::BIGINT AS positives,
           1 - avg(is_delayed) AS baseline_accuracy,
           (sum(mean_rank * is_delayed) - positives * (positives + 1) / 2)
               / nullif(positives * (scored_rows - positives), 0) AS roc_auc
    FROM ranked GROUP BY model_step
)
SELECT *, roc_auc - lag(roc_auc) OVER (ORDER BY model_step) AS auc_gain FROM judged
