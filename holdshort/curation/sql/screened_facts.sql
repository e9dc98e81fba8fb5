-- One row per flight after code recovery, with the reason why it is set aside, if it is.
WITH recovered AS (
    SELECT f.* REPLACE (coalesce(o.iata_code, origin_airport) AS origin_airport,
                        coalesce(d.iata_code, destination_airport) AS destination_airport)
    FROM flight_facts f
    LEFT JOIN airport_code_recovery o ON f.month = 10 AND o.old_code = f.origin_airport
    LEFT JOIN airport_code_recovery d ON f.month = 10 AND d.old_code = f.destination_airport
)
SELECT *,
       CASE WHEN flight_date IS NULL OR dep_hour IS NULL THEN 'invalid_time'
            WHEN airline NOT IN (SELECT iata_code FROM airlines) THEN 'unknown_airline'
            WHEN origin_airport NOT IN (SELECT iata_code FROM airports)
              OR destination_airport NOT IN (SELECT iata_code FROM airports) THEN 'unknown_airport'
       END AS reason
FROM recovered
QUALIFY row_number() OVER (
    PARTITION BY year, month, day, airline, flight_number, origin_airport, scheduled_departure
    ORDER BY day_of_week, tail_number, destination_airport, departure_time, departure_delay,
             taxi_out, wheels_off, scheduled_time, elapsed_time, air_time, distance, wheels_on,
             taxi_in, scheduled_arrival, arrival_time, arrival_delay, diverted, cancelled,
             cancellation_reason, air_system_delay, security_delay, airline_delay,
             late_aircraft_delay, weather_delay) = 1
