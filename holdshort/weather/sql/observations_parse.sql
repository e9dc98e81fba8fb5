SELECT station, observed_at, obs_ts, wind_dir, temp_c, dewpoint_c, wind_speed, visibility_m,
       ceiling_m, precip_mm, plausible
FROM routine_reports
