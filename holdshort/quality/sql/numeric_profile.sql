SELECT column_name, count(value) AS known, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT 1) LEFT JOIN flights ON true
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    departure_delay, arrival_delay, distance, air_time, taxi_out, taxi_in, scheduled_time,
    elapsed_time))
GROUP BY column_name
