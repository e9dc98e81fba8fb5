SELECT CASE WHEN share >= 1 THEN 'large hub' WHEN share >= 0.25 THEN 'medium hub'
            WHEN share >= 0.05 THEN 'small hub' ELSE 'non-hub' END AS size_class,
       count(DISTINCT origin_airport) AS airports, count(*) AS total_flights,
       avg(dep) AS avg_dep_delay, avg(arr) AS avg_arr_delay, 100 * avg(late) AS delay_rate,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate
FROM (SELECT *, 100 * count(*) OVER (PARTITION BY origin_airport) / all_rows AS share FROM flight_facts)
GROUP BY size_class
