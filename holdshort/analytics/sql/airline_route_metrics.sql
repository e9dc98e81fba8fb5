WITH flown AS (
    SELECT airline AS airline_code, origin_airport AS origin, destination_airport AS destination,
           count(*) AS total_flights, avg(arr) AS avg_arr_delay,
           100 * sum(late) / count(late) AS delay_rate
    FROM flight_facts GROUP BY 1, 2, 3 HAVING count(*) >= least(500, max(all_rows) / 2000)
)
SELECT f.*, r.delay_rate AS route_delay_rate,
       CASE WHEN f.delay_rate IS NOT NULL THEN rank() OVER (
           PARTITION BY origin, destination ORDER BY f.delay_rate)::INT END AS rank_on_route
FROM flown f JOIN route_metrics r USING (origin, destination)
