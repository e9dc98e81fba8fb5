SELECT CASE WHEN NOT completed THEN status WHEN late = 1 THEN 'late' WHEN late = 0 THEN 'on_time'
            ELSE 'unknown' END AS outcome,
       count(*) AS flights, count(*) - count(departure_delay) AS null_departure_delay,
       count(*) - count(arrival_delay) AS null_arrival_delay,
       count(*) - count(air_time) AS null_air_time,
       count(cancellation_reason) AS has_cancellation_reason,
       count(air_system_delay) AS has_air_system_delay, count(security_delay) AS has_security_delay,
       count(airline_delay) AS has_airline_delay,
       count(late_aircraft_delay) AS has_late_aircraft_delay,
       count(weather_delay) AS has_weather_delay
FROM flight_facts GROUP BY outcome
