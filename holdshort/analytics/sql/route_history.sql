WITH months AS (
    SELECT origin, destination, year, month, count(*) AS total_flights,
           avg(arr_delay) FILTER (status = 'completed') AS avg_delay,
           100 * avg(is_delayed) AS delay_rate,
           100 * avg((status = 'cancelled')::INT) AS cancellation_rate
    FROM curate_flights GROUP BY ALL
)
SELECT m.*, m.delay_rate - p.delay_rate AS change_pp
FROM months m
LEFT JOIN months p ON p.origin = m.origin AND p.destination = m.destination
                  AND 12 * p.year + p.month + 1 = 12 * m.year + m.month
