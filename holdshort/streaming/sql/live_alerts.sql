SELECT d.batch_no, origin, count(*) AS flights, count(*) FILTER (is_delayed = 1) AS delayed,
       100 * delayed / count(*) AS delay_rate_pct
FROM (SELECT DISTINCT batch_no FROM flight_feed) d JOIN flight_feed e ON e.batch_no <= d.batch_no
WHERE origin IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20 AND 10 * delayed >= 3 * count(*)
