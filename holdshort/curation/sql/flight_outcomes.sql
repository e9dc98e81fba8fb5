SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure, status,
       status = 'cancelled' AND departure_delay IS NOT NULL AS cancelled_after_pushback,
       decoded_reason AS cancellation_reason, late AS is_delayed, (dep >= 15)::INT AS is_delayed_dep,
       delay_category,
       CASE WHEN late = 1 THEN coalesce(airline_delay, 0) END AS delay_carrier,
       CASE WHEN late = 1 THEN coalesce(weather_delay, 0) END AS delay_weather,
       CASE WHEN late = 1 THEN coalesce(air_system_delay, 0) END AS delay_nas,
       CASE WHEN late = 1 THEN coalesce(security_delay, 0) END AS delay_security,
       CASE WHEN late = 1 THEN coalesce(late_aircraft_delay, 0) END AS delay_late_aircraft
FROM flight_facts
