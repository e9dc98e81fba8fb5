WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY origin_airport, destination_airport) AS volume,
           volume / (SELECT avg(total_flights) FROM route_metrics) AS multiple
    FROM flight_facts
)
SELECT CASE WHEN multiple < 0.25 THEN 1 WHEN multiple < 0.5 THEN 2 WHEN multiple < 1 THEN 3
            WHEN multiple < 2 THEN 4 WHEN multiple < 4 THEN 5 ELSE 6 END AS volume_band,
       count(DISTINCT (origin_airport, destination_airport)) AS routes, min(volume) AS fewest_flights,
       max(volume) AS most_flights, count(*) AS total_flights, avg(arr) AS avg_arr_delay,
       100 * avg(late) AS delay_rate, 100 * avg((status = 'cancelled')::INT) AS cancellation_rate
FROM sized GROUP BY volume_band
