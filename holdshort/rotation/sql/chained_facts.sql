-- One row per flight, with its place in its aircraft's day.
SELECT *, row_number() OVER chain::INT AS leg_number, lag(origin_airport) OVER chain AS prev_origin,
       lag(arrival_delay) OVER chain AS prev_arr_delay, lag(status) OVER chain AS prev_status,
       minutes[1] - lag(minutes[3]) OVER chain AS scheduled_turnaround
FROM unique_facts WHERE tail_number IS NOT NULL AND dep_hour IS NOT NULL
WINDOW chain AS (PARTITION BY tail_number, year, month, day
                 ORDER BY minutes[1], airline, flight_number, origin_airport, scheduled_departure)
UNION ALL BY NAME
SELECT * FROM unique_facts WHERE tail_number IS NULL OR dep_hour IS NULL
