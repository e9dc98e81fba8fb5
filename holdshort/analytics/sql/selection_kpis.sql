WITH chosen AS (
    SELECT * FROM flight_facts WHERE flight_date BETWEEN '2015-04-15' AND '2015-08-15'
), scoped AS (
    SELECT 'all' AS scope, '' AS key1, '' AS key2, * FROM flight_facts
    UNION ALL SELECT 'network', '', '', * FROM chosen
    UNION ALL SELECT 'airline', airline, '', * FROM chosen
    UNION ALL SELECT 'airport', origin_airport, '', * FROM chosen
    UNION ALL SELECT 'route', origin_airport, destination_airport, * FROM chosen
    UNION ALL BY NAME SELECT unnest(['all', 'network']) AS scope, '' AS key1, '' AS key2
)
SELECT scope, key1, key2, count(status) AS total_flights,
       count(*) FILTER (completed) AS completed_flights,
       count(*) FILTER (late = 1) AS delayed_flights, 100 - 100 * avg(late) AS on_time_pct,
       100 * avg(late) AS delay_rate, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay,
       quantile_disc(arr, 0.5) AS median_delay,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate,
       100 * avg((status = 'diverted')::INT) AS diversion_rate
FROM scoped GROUP BY ALL
