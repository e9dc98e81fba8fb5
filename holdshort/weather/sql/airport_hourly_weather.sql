SELECT airport_code, obs_ts::DATE AS obs_date, hour(obs_ts)::INT AS obs_hour, count(*) AS reports,
       avg(temp_c) AS temp_c, avg(dewpoint_c) AS dewpoint_c, avg(wind_speed) AS wind_speed,
       min(visibility_m) AS visibility_m, min(ceiling_m) AS ceiling_m, max(precip_mm) AS precip_mm,
       max(COLUMNS('^wx_.*')) AS "\0"
FROM routine_reports JOIN station_match ON station_id = station
WHERE plausible AND obs_ts IS NOT NULL GROUP BY 1, 2, 3
