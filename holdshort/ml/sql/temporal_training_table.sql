WITH labelled AS (
    SELECT *, CASE WHEN month <= 9 THEN late END AS taught, avg(taught) OVER () AS g
    FROM unique_facts
    LEFT JOIN airport_hourly_weather
        ON airport_code = origin_airport AND obs_date = flight_date AND obs_hour = dep_hour
    WHERE late IS NOT NULL
)
SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure,
       late AS is_delayed, CASE WHEN month <= 9 THEN 'train' ELSE 'test' END AS split,
       (coalesce(sum(taught) OVER o, 0) + 100 * g) / (count(taught) OVER o + 100) AS origin_delay_rate,
       (coalesce(sum(taught) OVER d, 0) + 100 * g) / (count(taught) OVER d + 100) AS dest_delay_rate,
       (coalesce(sum(taught) OVER a, 0) + 100 * g) / (count(taught) OVER a + 100) AS airline_delay_rate,
       (coalesce(sum(taught) OVER r, 0) + 100 * g) / (count(taught) OVER r + 100) AS route_delay_rate,
       CASE WHEN dep_hour IS NULL THEN g
            ELSE (coalesce(sum(taught) OVER h, 0) + 100 * g) / (count(taught) OVER h + 100)
       END AS origin_hour_delay_rate,
       (coalesce(sum(taught) OVER p, 0) + 100 * g) / (count(taught) OVER p + 100)
           AS airline_origin_delay_rate,
       coalesce(COLUMNS('^(temp_c|dewpoint_c|wind_speed|visibility_m|ceiling_m|precip_mm|wx_.*)$'),
                avg(COLUMNS('^(temp_c|dewpoint_c|wind_speed|visibility_m|ceiling_m|precip_mm|wx_.*)$'))
                    FILTER (month <= 9) OVER (), 0) AS "\0",
       CASE taught WHEN 1 THEN (1 - g) / g WHEN 0 THEN 1 END AS weight
FROM labelled
WINDOW o AS (PARTITION BY origin_airport), d AS (PARTITION BY destination_airport),
       a AS (PARTITION BY airline), r AS (PARTITION BY origin_airport, destination_airport),
       h AS (PARTITION BY origin_airport, dep_hour), p AS (PARTITION BY airline, origin_airport)
