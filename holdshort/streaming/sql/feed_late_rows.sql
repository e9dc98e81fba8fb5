SELECT batch_no, count(*) AS events, count(*) - count(event_time) AS untimed_events, watermark,
       count(*) FILTER (event_time <= watermark) AS late_events,
       max(epoch_us(watermark) - epoch_us(event_time)) FILTER (event_time <= watermark) // 60000000
           AS max_late_minutes
FROM watermarked_feed GROUP BY batch_no, watermark
