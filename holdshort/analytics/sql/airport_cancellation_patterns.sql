SELECT origin_airport AS airport_code, decoded_reason AS reason, count(*) AS cancellations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin_airport) AS pct_of_cancellations,
       100 * count(*) / max(departures) AS pct_of_flights
FROM (SELECT *, count(*) OVER (PARTITION BY origin_airport) AS departures FROM flight_facts)
WHERE cancelled = 1 GROUP BY 1, 2
