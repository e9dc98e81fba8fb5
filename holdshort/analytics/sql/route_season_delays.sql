SELECT origin_airport AS origin, destination_airport AS destination, season, count(*) AS flights,
       avg(arr) AS avg_delay, 100 * avg(late) AS delay_rate, max(yearly) AS route_avg_delay
FROM (SELECT *, avg(arr) OVER (PARTITION BY origin_airport, destination_airport) AS yearly
      FROM flight_facts)
WHERE late IS NOT NULL GROUP BY 1, 2, 3
