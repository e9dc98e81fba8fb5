WITH late_legs AS (
    SELECT *, leg_number - row_number() OVER (
                  PARTITION BY tail_number, year, month, day ORDER BY leg_number) AS run
    FROM chained_facts WHERE late = 1 AND leg_number IS NOT NULL
)
SELECT tail_number, year, month, day, min(leg_number) AS first_leg,
       arg_min(origin_airport, leg_number) AS root_origin, arg_min(airline, leg_number) AS root_airline,
       arg_min(arr, leg_number) AS root_delay, count(*)::INT AS legs,
       (sum(arr) - arg_min(arr, leg_number))::BIGINT AS knock_on_minutes,
       arg_max(destination_airport, leg_number) AS last_destination
FROM late_legs GROUP BY tail_number, year, month, day, run HAVING count(*) >= 2
