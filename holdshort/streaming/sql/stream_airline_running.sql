SELECT airline_code, count(*) AS flights, count(*) FILTER (is_delayed = 1) AS delayed,
       avg(dep_delay) AS avg_dep_delay, 100 * delayed / count(*) AS delay_rate_pct
FROM flight_feed GROUP BY airline_code
