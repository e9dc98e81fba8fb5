SELECT flight_date, airline_code, flight_number, origin, scheduled_departure, sched_dep_hour,
       status, is_delayed, w.* EXCLUDE (airport_code, obs_date, obs_hour, reports)
FROM curate_flights
LEFT JOIN airport_hourly_weather w
    ON airport_code = origin AND obs_date = flight_date AND obs_hour = sched_dep_hour
