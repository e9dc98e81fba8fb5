SELECT f.airline AS airline_code, l.airline AS airline_name, count(*) AS total_flights,
       count(DISTINCT state) AS origin_states, avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay,
       max(arr) AS max_arr_delay, count(*) FILTER (late = 1) AS late_flights,
       100 * avg(late) AS delay_rate
FROM flight_facts f
LEFT JOIN airlines l ON l.iata_code = f.airline
LEFT JOIN airports p ON p.iata_code = origin_airport
WHERE completed GROUP BY 1, 2
