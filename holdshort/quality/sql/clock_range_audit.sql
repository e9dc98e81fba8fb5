WITH clocks AS (
    SELECT * FROM flights UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        scheduled_departure, departure_time, scheduled_arrival, arrival_time))
),
names(column_name) AS (
    VALUES ('scheduled_departure'), ('departure_time'), ('scheduled_arrival'), ('arrival_time')
)
SELECT column_name, count(year) - count(value) AS nulls, min(value) AS min_value,
       max(value) AS max_value, count(*) FILTER (value < 0 OR value > 2400) AS out_of_range,
       count(*) FILTER (value >= 0 AND value % 100 >= 60) AS bad_minutes,
       count(*) FILTER (value = 2400) AS at_2400
FROM names LEFT JOIN clocks USING (column_name) GROUP BY column_name
