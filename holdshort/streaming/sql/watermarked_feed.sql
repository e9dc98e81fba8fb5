-- Every event with the watermark that the deliveries before its own had set.
WITH marks AS (
    SELECT batch_no, max(max(event_time)) OVER (
               ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 2 HOURS AS watermark
    FROM flight_feed GROUP BY batch_no
)
SELECT * FROM flight_feed JOIN marks USING (batch_no)
