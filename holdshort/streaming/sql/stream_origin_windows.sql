SELECT time_bucket(INTERVAL 3 HOURS, event_time) AS window_start,
       time_bucket(INTERVAL 3 HOURS, event_time) + INTERVAL 3 HOURS AS window_end, origin,
       count(*) AS flights, count(*) FILTER (is_delayed = 1) AS delayed,
       100 * delayed / count(*) AS delay_rate_pct, count(*) >= 20 AS meets_min_sample
FROM flight_feed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
