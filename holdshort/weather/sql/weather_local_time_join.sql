-- DuckDB reads a repeated local hour as its second occurrence, so the hour before is tried too.
WITH local AS (
    SELECT f.*, time_zone, flight_date + to_hours(dep_hour) AS wall
    FROM flight_facts f
    LEFT JOIN airport_zones ON iata_code = origin_airport
          AND time_zone IN (SELECT name FROM pg_timezone_names())
          AND (time_zone LIKE '%/%' OR length(time_zone) <> 3
               OR time_zone IN ('UTC', 'GMT', 'EST', 'MST', 'HST', 'CET', 'EET', 'WET'))
),
timed AS (
    SELECT *, epoch(timezone(time_zone, wall)) AS second,
           CASE WHEN timezone(time_zone, to_timestamp(second - 3600)) = wall THEN second - 3600
                ELSE second END AS first,
           make_timestamp(floor(first / 3600)::BIGINT * 3600000000) AS utc_hour
    FROM local
)
SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure, utc_hour,
       w.* EXCLUDE (airport_code, obs_date, obs_hour, reports)
FROM timed
LEFT JOIN airport_hourly_weather w
    ON airport_code = origin_airport AND obs_date = utc_hour::DATE AND obs_hour = hour(utc_hour)
