SELECT airline AS airline_code, threshold_minutes, count(*) AS flights,
       count(*) FILTER (arr >= threshold_minutes) AS late_flights,
       100 * late_flights / count(*) AS late_pct,
       100 * sum(late_flights) OVER same / sum(count(*)) OVER same AS network_pct
FROM (SELECT airline, arr, unnest([15, 30, 60]) AS threshold_minutes FROM flight_facts)
WHERE arr IS NOT NULL GROUP BY 1, 2 WINDOW same AS (PARTITION BY threshold_minutes)
