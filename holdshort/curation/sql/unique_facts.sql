-- The facts of the one row that survives for each flight key.
SELECT * FROM flight_facts
QUALIFY row_number() OVER (
    PARTITION BY year, month, day, airline, flight_number, origin_airport, scheduled_departure
    ORDER BY day_of_week, tail_number, destination_airport, departure_time, departure_delay,
             taxi_out, wheels_off, scheduled_time, elapsed_time, air_time, distance, wheels_on,
             taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled,
             cancellation_reason, air_system_delay, security_delay, airline_delay,
             late_aircraft_delay, weather_delay) = 1
