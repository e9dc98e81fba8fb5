WITH used AS (
    SELECT airport_code, avg_dep_delay, delay_rate, total_flights, cancellation_rate,
           peak_hour_congestion_ratio, airlines_served
    FROM airport_metrics
    WHERE meets_min_sample AND avg_dep_delay + delay_rate + peak_hour_congestion_ratio IS NOT NULL
)
SELECT airport_code,
       CASE WHEN min(COLUMNS('^[^a].*|^av.*|^airlines.*')) OVER ()
                 = max(COLUMNS('^[^a].*|^av.*|^airlines.*')) OVER () THEN 0
            ELSE (COLUMNS('^[^a].*|^av.*|^airlines.*') - avg(COLUMNS('^[^a].*|^av.*|^airlines.*')) OVER ())
                 / stddev_samp(COLUMNS('^[^a].*|^av.*|^airlines.*')) OVER () END AS "z_\0"
FROM used
