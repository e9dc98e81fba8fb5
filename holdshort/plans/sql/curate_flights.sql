SELECT flight_date, year, month, day, day_of_week, f.airline AS airline_code,
       l.airline AS airline_name, flight_number, tail_number,
       origin_airport AS origin, o.airport AS origin_name, o.city AS origin_city,
       o.state AS origin_state, o.latitude AS origin_lat, o.longitude AS origin_lon,
       destination_airport AS destination, d.airport AS dest_name, d.city AS dest_city,
       d.state AS dest_state, d.latitude AS dest_lat, d.longitude AS dest_lon,
       origin_airport || '-' || destination_airport AS route, scheduled_departure,
       minutes[1] AS sched_dep_min, dep_hour AS sched_dep_hour, minutes[2] AS actual_dep_min,
       minutes[3] AS sched_arr_min, minutes[4] AS actual_arr_min, scheduled_time AS sched_duration,
       elapsed_time AS actual_duration, air_time, distance, taxi_out, taxi_in, status,
       status = 'cancelled' AND departure_delay IS NOT NULL AS cancelled_after_pushback,
       decoded_reason AS cancellation_reason, departure_delay AS dep_delay,
       arrival_delay AS arr_delay, late AS is_delayed, (dep >= 15)::INT AS is_delayed_dep,
       delay_category,
       CASE WHEN late = 1 THEN coalesce(airline_delay, 0) END AS delay_carrier,
       CASE WHEN late = 1 THEN coalesce(weather_delay, 0) END AS delay_weather,
       CASE WHEN late = 1 THEN coalesce(air_system_delay, 0) END AS delay_nas,
       CASE WHEN late = 1 THEN coalesce(security_delay, 0) END AS delay_security,
       CASE WHEN late = 1 THEN coalesce(late_aircraft_delay, 0) END AS delay_late_aircraft,
       time_of_day, season, day_of_week IN (6, 7) AS is_weekend
FROM screened_facts f
JOIN airlines l ON l.iata_code = f.airline
JOIN airports o ON o.iata_code = origin_airport
JOIN airports d ON d.iata_code = destination_airport
WHERE reason IS NULL
