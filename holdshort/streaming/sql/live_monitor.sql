SELECT origin, count(*) AS flights, count(*) FILTER (is_delayed = 1) AS delayed,
       100 * delayed / count(*) AS delay_rate_pct
FROM flight_feed GROUP BY origin
