-- An event is dropped if its window had closed before its delivery arrived.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 3 HOURS, event_time) AS window_start,
           window_start + INTERVAL 3 HOURS AS window_end
    FROM watermarked_feed
)
SELECT window_start, window_end, origin, count(*) AS flights,
       count(*) FILTER (is_delayed = 1) AS delayed
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 HOURS FROM flight_feed)
  AND (watermark IS NULL OR window_end > watermark)
GROUP BY 1, 2, 3
