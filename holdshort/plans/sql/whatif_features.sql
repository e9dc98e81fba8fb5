WITH miles AS (
    SELECT origin_airport AS origin, destination_airport AS destination,
           round(avg(distance))::INT AS miles
    FROM flights GROUP BY ALL
),
presets(word, seen, clouds, fall, flags) AS (
    VALUES ('rain', 8000, 3000, 2.5, ['rain']), ('fog', 1200, 300, 0, ['fog']),
           ('snow', 2000, 800, 5, ['snow']), ('freezing', 2500, 600, 3, ['freezing']),
           ('thunderstorm', 4000, 1500, 8, ['thunderstorm', 'rain'])
),
rates AS MATERIALIZED (SELECT lookup, [key1, key2] AS k, rate FROM inference_lookups),
asked AS (SELECT *, (SELECT rate FROM rates WHERE lookup = 'global') AS g FROM risk_requests)
SELECT request_id, coalesce(miles, 1000) AS distance,
       greatest(floor(distance / 7) + 30, 40)::INT AS sched_duration,
       coalesce(a.rate, g) AS origin_delay_rate, coalesce(b.rate, g) AS dest_delay_rate,
       coalesce(c.rate, g) AS airline_delay_rate, coalesce(d.rate, g) AS route_delay_rate,
       coalesce(e.rate, g) AS origin_hour_delay_rate,
       coalesce(f.rate, g) AS airline_origin_delay_rate,
       r.temp_c, coalesce(usual.dewpoint_c, r.temp_c - 5) AS dewpoint_c, r.wind_speed,
       coalesce(t.visibility_m, seen, 16000) AS visibility_m,
       coalesce(t.ceiling_m, clouds, 22000) AS ceiling_m, coalesce(t.precip_mm, fall, 0) AS precip_mm,
       coalesce(t.wx_thunderstorm, list_contains(flags, 'thunderstorm')::INT, 0) AS wx_thunderstorm,
       coalesce(t.wx_snow, list_contains(flags, 'snow')::INT, 0) AS wx_snow,
       coalesce(t.wx_rain, list_contains(flags, 'rain')::INT, 0) AS wx_rain,
       coalesce(t.wx_fog, list_contains(flags, 'fog')::INT, 0) AS wx_fog,
       coalesce(t.wx_freezing, list_contains(flags, 'freezing')::INT, 0) AS wx_freezing,
       coalesce(t.wx_haze_smoke, 0) AS wx_haze_smoke
FROM asked r
LEFT JOIN miles m ON m.origin = r.origin AND m.destination = r.destination
LEFT JOIN presets ON word = conditions
LEFT JOIN weather_climatology usual ON usual.origin = r.origin AND usual.month = r.month
LEFT JOIN weather_climatology t ON t.origin = r.origin AND t.month = r.month AND conditions = 'typical'
LEFT JOIN rates a ON a.lookup = 'origin' AND a.k = [r.origin, '']
LEFT JOIN rates b ON b.lookup = 'destination' AND b.k = [r.destination, '']
LEFT JOIN rates c ON c.lookup = 'airline' AND c.k = [airline_code, '']
LEFT JOIN rates d ON d.lookup = 'route' AND d.k = [r.origin, r.destination]
LEFT JOIN rates e ON e.lookup = 'origin_hour' AND e.k = [r.origin, sched_dep_hour::VARCHAR]
LEFT JOIN rates f ON f.lookup = 'airline_origin' AND f.k = [airline_code, r.origin]
WHERE r.origin <> r.destination
