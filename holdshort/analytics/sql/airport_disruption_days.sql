WITH days AS (
    SELECT origin AS airport_code, flight_date, count(*) AS n,
           count(*) FILTER (status <> 'completed' OR is_delayed = 1) AS d,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           [sum(delay_carrier), sum(delay_late_aircraft), sum(delay_nas), sum(delay_security),
            sum(delay_weather)] AS minutes
    FROM curate_flights GROUP BY ALL
), compared AS (
    SELECT *, (sum(d) OVER own - d) / nullif(sum(n) OVER own - n, 0) AS p
    FROM days WINDOW own AS (PARTITION BY airport_code)
)
SELECT airport_code, flight_date, n AS flights, d AS disrupted, cancelled,
       100 * d / n AS disrupted_pct, 100 * p AS usual_pct,
       (d - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score,
       CASE WHEN list_max(minutes) > 0
            THEN ['carrier', 'late_aircraft', 'nas', 'security', 'weather']
                 [list_position(minutes, list_max(minutes))] END AS main_cause
FROM compared WHERE n >= 20 AND round(z_score, 9) >= 3
