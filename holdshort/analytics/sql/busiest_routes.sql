SELECT row_number() OVER (ORDER BY total_flights DESC, origin, destination)::INT AS position,
       origin, destination, total_flights, avg_delay, delay_rate, cancellation_rate
FROM route_metrics QUALIFY position <= 20
