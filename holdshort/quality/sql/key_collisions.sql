SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure,
       count(*) AS copies, count(DISTINCT f) AS versions, versions > 1 AS conflicting
FROM flights f
GROUP BY year, month, day, airline, flight_number, origin_airport, scheduled_departure
HAVING copies > 1
