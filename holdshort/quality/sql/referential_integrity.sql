SELECT 'unknown_airline' AS problem, airline AS code, count(*) AS flights
FROM flights WHERE airline NOT IN (SELECT iata_code FROM airlines) GROUP BY ALL
UNION ALL
SELECT 'unknown_origin', origin_airport, count(*)
FROM flights WHERE origin_airport NOT IN (SELECT iata_code FROM airports) GROUP BY ALL
UNION ALL
SELECT 'unknown_destination', destination_airport, count(*)
FROM flights WHERE destination_airport NOT IN (SELECT iata_code FROM airports) GROUP BY ALL
UNION ALL
SELECT 'unused_airline', iata_code, 0 FROM airlines WHERE iata_code NOT IN (SELECT airline FROM flights)
UNION ALL
SELECT 'unused_airport', iata_code, 0 FROM airports
WHERE iata_code NOT IN (SELECT unnest([origin_airport, destination_airport]) FROM flights)
UNION ALL
SELECT 'no_coordinates', iata_code, count(origin_airport)
FROM airports LEFT JOIN flights ON origin_airport = iata_code
WHERE latitude IS NULL OR longitude IS NULL GROUP BY ALL
