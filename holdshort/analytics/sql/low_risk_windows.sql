WITH used AS (
    SELECT *, 100 * avg(late) OVER (PARTITION BY origin_airport, destination_airport) AS overall
    FROM flight_facts WHERE late IS NOT NULL AND dep_hour IS NOT NULL
)
SELECT origin_airport AS origin, destination_airport AS destination, time_of_day, count(*) AS flights,
       100 * sum(late) / count(*) AS delay_rate, count(*) OVER same_route::INT AS choices,
       max(overall) AS route_delay_rate
FROM used GROUP BY 1, 2, 3 HAVING count(*) >= least(100, max(all_rows) / 10000)
WINDOW same_route AS (PARTITION BY origin_airport, destination_airport)
QUALIFY row_number() OVER (same_route ORDER BY delay_rate, count(*) DESC, min(dep_hour)) = 1
