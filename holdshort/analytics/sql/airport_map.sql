SELECT airport_code, airport_name, lat, lon, total_flights, delay_rate,
       CASE WHEN delay_rate < 15 THEN 'good' WHEN delay_rate < 22 THEN 'warn'
            WHEN delay_rate >= 22 THEN 'bad' END AS tone
FROM airport_metrics WHERE lat IS NOT NULL AND lon IS NOT NULL
