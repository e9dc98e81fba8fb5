SELECT origin_airport AS airport_code, count(*) AS flights, count(temp_c) AS with_weather,
       100 * count(temp_c) / count(*) AS wx_coverage_pct,
       origin_airport IN (SELECT m.airport_code FROM station_match m) AS has_station
FROM facts_with_weather GROUP BY origin_airport
