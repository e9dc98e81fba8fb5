SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure, tail_number,
       leg_number, prev_origin, prev_arr_delay, prev_status, scheduled_turnaround,
       (prev_arr_delay IS NOT NULL)::INT AS has_inbound
FROM chained_facts
