-- Every source row beside its origin's weather at the scheduled hour.
SELECT * FROM flight_facts
LEFT JOIN airport_hourly_weather
    ON airport_code = origin_airport AND obs_date = flight_date AND obs_hour = dep_hour
