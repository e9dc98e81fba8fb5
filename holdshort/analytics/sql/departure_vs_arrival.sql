SELECT airline AS airline_code, count(*) AS flights,
       count(*) FILTER (dep >= 15 AND arr >= 15) AS late_both,
       count(*) FILTER (dep >= 15 AND arr < 15) AS late_departure_only,
       count(*) FILTER (dep < 15 AND arr >= 15) AS late_arrival_only,
       count(*) FILTER (dep < 15 AND arr < 15) AS late_neither,
       avg(dep::BIGINT - arr) AS avg_minutes_made_up,
       CASE WHEN min(dep) < max(dep) AND min(arr) < max(arr) THEN corr(dep, arr) END AS correlation
FROM flight_facts WHERE dep IS NOT NULL AND arr IS NOT NULL GROUP BY 1
