SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure, flight_date,
       minutes[1] AS sched_dep_min, minutes[2] AS actual_dep_min, minutes[3] AS sched_arr_min,
       minutes[4] AS actual_arr_min, dep_hour AS sched_dep_hour, time_of_day, season,
       day_of_week IN (6, 7) AS is_weekend, origin_airport || '-' || destination_airport AS route
FROM flight_facts
