SELECT batch_no, count(*) AS batch_events, sum(count(*)) OVER so_far::BIGINT AS events,
       sum(count(*) FILTER (is_delayed = 1)) OVER so_far::BIGINT AS delayed,
       100 * delayed / events AS delay_rate_pct,
       CASE WHEN delay_rate_pct < 15 THEN 'good' WHEN delay_rate_pct < 22 THEN 'warn' ELSE 'bad' END
           AS tone
FROM flight_feed GROUP BY batch_no WINDOW so_far AS (ORDER BY batch_no)
