SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, airline_code, origin, destination,
                          sched_dep_hour, dep_delay, arr_delay, is_delayed)::INT AS position,
       batch_no, event_time, airline_code, origin, destination, sched_dep_hour, dep_delay, arr_delay,
       is_delayed
FROM flight_feed WHERE batch_no = (SELECT max(batch_no) FROM flight_feed)
QUALIFY position <= 15
