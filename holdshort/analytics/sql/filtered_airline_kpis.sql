SELECT airline AS airline_code, count(*) AS total_flights, avg(arr) AS avg_arr_delay,
       100 * avg((arr >= 30)::INT) AS delay_rate,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate
FROM flight_facts
WHERE flight_date BETWEEN '2015-04-15' AND '2015-08-15' AND season = 'summer'
  AND dep_hour BETWEEN 12 AND 17
GROUP BY 1
