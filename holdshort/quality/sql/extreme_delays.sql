SELECT row_number() OVER (ORDER BY departure_delay DESC, month, day, airline, origin_airport,
                          destination_airport, arrival_delay, cancelled, diverted)::INT AS position,
       month, day, airline, origin_airport, destination_airport, departure_delay, arrival_delay,
       cancelled, diverted
FROM flights WHERE departure_delay IS NOT NULL
QUALIFY position <= 10
