SELECT phase, airline_code, count(*) AS flights, count(*) FILTER (is_delayed = 1) AS delayed
FROM (SELECT *, unnest(['stopped', 'resumed']) AS phase FROM flight_feed)
WHERE phase = 'resumed' OR batch_no <= 4 GROUP BY 1, 2
