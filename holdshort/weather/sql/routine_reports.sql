-- The routine reports with their measurements and flags.
WITH fields AS (
    SELECT station, observed_at, aa1,
           list_transform(
               [split_part(wnd, ',', 1), split_part(tmp, ',', 1), split_part(dew, ',', 1),
                split_part(wnd, ',', 4), split_part(vis, ',', 1), split_part(cig, ',', 1),
                split_part(aa1, ',', 2)],
               lambda field: CASE WHEN regexp_full_match(field, '[+-]?[0-9]+')
                                  THEN try_cast(field AS DOUBLE) END) AS n,
           regexp_extract_all(coalesce(rem, ''), '[A-Za-z0-9_]+') AS words
    FROM observations WHERE report_type = 'FM-15'
)
SELECT station, observed_at,
       CASE WHEN regexp_full_match(observed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND observed_at >= '0001' THEN try_cast(observed_at AS TIMESTAMP) END AS obs_ts,
       nullif(n[1], 999) AS wind_dir, nullif(n[2], 9999) / 10 AS temp_c,
       nullif(n[3], 9999) / 10 AS dewpoint_c, nullif(n[4], 9999) / 10 AS wind_speed,
       nullif(n[5], 999999) AS visibility_m, nullif(n[6], 99999) AS ceiling_m,
       CASE WHEN aa1 IS NULL THEN 0 ELSE nullif(n[7], 9999) / 10 END AS precip_mm,
       NOT coalesce(temp_c > 100 OR temp_c < -90 OR wind_speed > 120 OR visibility_m > 200000
                    OR precip_mm > 500, false) AS plausible,
       list_has_any(words, ['TS', 'TSRA', 'TSSN', 'TSGR'])::INT AS wx_thunderstorm,
       (len(list_filter(words, lambda word: regexp_matches(word, '(^|[^A-Z])SN$'))) > 0)::INT AS wx_snow,
       (len(list_filter(words, lambda word: regexp_matches(word, '(^|[^A-Z])RA$'))) > 0)::INT AS wx_rain,
       list_has_any(words, ['FG', 'BR'])::INT AS wx_fog,
       list_has_any(words, ['FZRA', 'FZDZ', 'FZFG'])::INT AS wx_freezing,
       list_has_any(words, ['HZ', 'FU'])::INT AS wx_haze_smoke
FROM fields
