WITH counts AS (
    SELECT model_step, threshold_pct,
           count(*) FILTER (is_delayed = 1 AND probability >= threshold_pct / 100) AS tp,
           count(*) FILTER (is_delayed = 0 AND probability >= threshold_pct / 100) AS fp,
           count(*) FILTER (is_delayed = 1 AND probability < threshold_pct / 100) AS fn,
           count(*) FILTER (is_delayed = 0 AND probability < threshold_pct / 100) AS tn
    FROM (SELECT *, unnest(range(20, 81, 5))::INT AS threshold_pct FROM model_scores)
    WHERE is_delayed IN (0, 1) AND probability BETWEEN 0 AND 1 GROUP BY 1, 2
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       row_number() OVER (PARTITION BY model_step ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM counts
