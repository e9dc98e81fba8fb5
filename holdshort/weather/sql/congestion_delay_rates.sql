WITH met AS (
    SELECT DISTINCT year, month, day, origin_airport, scheduled_departure,
           wx_thunderstorm + wx_snow + wx_rain + wx_fog + wx_freezing + wx_haze_smoke AS flags
    FROM weather_local_time_join
), slotted AS (
    SELECT *, count(*) OVER (PARTITION BY origin_airport, flight_date, dep_hour) AS in_slot
    FROM flight_facts JOIN met USING (year, month, day, origin_airport, scheduled_departure)
    WHERE flight_date IS NOT NULL AND dep_hour IS NOT NULL
      AND origin_airport IN (SELECT airport_code FROM airport_metrics WHERE meets_min_sample)
), loaded AS (
    SELECT *, in_slot / max(in_slot) OVER (PARTITION BY origin_airport) AS fullness FROM slotted
)
SELECT CASE WHEN fullness <= 0.25 THEN 1 WHEN fullness <= 0.5 THEN 2 WHEN fullness <= 0.75 THEN 3
            ELSE 4 END AS load_band,
       CASE WHEN flags > 0 THEN 'adverse' WHEN flags = 0 THEN 'fair' ELSE 'unknown' END AS weather,
       count(DISTINCT (origin_airport, flight_date, dep_hour)) AS slots, count(*) AS flights,
       100 * avg(late) AS delay_rate, avg(dep) AS avg_dep_delay,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate,
       avg(taxi_out) FILTER (completed) AS avg_taxi_out
FROM loaded GROUP BY ALL
