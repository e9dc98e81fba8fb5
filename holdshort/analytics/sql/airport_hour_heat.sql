SELECT origin_airport AS airport_code, dep_hour AS sched_dep_hour, count(*) AS total_flights,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin_airport) AS share_of_airport_pct,
       100 * avg(late) AS delay_rate, 100 * avg((status = 'cancelled')::INT) AS cancellation_rate
FROM flight_facts WHERE dep_hour IS NOT NULL GROUP BY 1, 2
