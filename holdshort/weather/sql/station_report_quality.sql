WITH everything AS (
    SELECT station, count(*) AS reports, count(*) FILTER (contains(rem, 'METAR')) AS with_metar_text
    FROM observations GROUP BY station
)
SELECT e.*, count(r.station) AS routine_reports, count(r.station) - count(obs_ts) AS untimed,
       count(*) FILTER (NOT plausible) AS implausible,
       count(r.station) - count(temp_c) AS missing_temp,
       count(r.station) - count(wind_speed) AS missing_wind,
       count(r.station) - count(visibility_m) AS missing_visibility,
       min(temp_c) FILTER (plausible) AS min_temp_c, max(temp_c) FILTER (plausible) AS max_temp_c,
       max(wind_speed) FILTER (plausible) AS max_wind_speed
FROM everything e LEFT JOIN routine_reports r ON r.station = e.station GROUP BY ALL
