WITH cells AS (
    UNPIVOT (
        SELECT split, month,
               COLUMNS('^(is_delayed|.*_delay_rate|.*_c|wind_speed|.*_m|precip_mm|wx_.*)$')::DOUBLE
        FROM temporal_training_table
    ) ON COLUMNS(* EXCLUDE (split, month)) INTO NAME feature VALUE seen
), compared AS (
    SELECT month, feature, seen, false AS trained FROM cells WHERE split = 'test'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT month) FROM cells WHERE split = 'test')), feature, seen, true
    FROM cells WHERE split = 'train'
), gaps AS (
    SELECT *, sum(trained::INT) OVER so_far / sum(trained::INT) OVER whole
              - sum((NOT trained)::INT) OVER so_far / sum((NOT trained)::INT) OVER whole AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY month, feature), so_far AS (whole ORDER BY round(seen, 6))
)
SELECT month, feature, count(*) FILTER (trained) AS train_rows,
       count(*) FILTER (NOT trained) AS month_rows, avg(seen) FILTER (trained) AS train_mean,
       avg(seen) FILTER (NOT trained) AS month_mean, max(abs(gap)) AS ks_distance,
       round(ks_distance, 12) > 0.1 AS drifted
FROM gaps GROUP BY month, feature HAVING train_rows > 0
