WITH raw AS (
    SELECT month, count(*) AS raw_flights,
           count(*) FILTER (origin_airport IN (SELECT iata_code FROM airports)) AS raw_with_metadata
    FROM flights GROUP BY month
)
SELECT raw.*, count(s.month) AS flights, count(DISTINCT s.origin_airport) AS airports,
       100 * sum(s.late) / count(s.late) AS delay_rate
FROM raw LEFT JOIN screened_facts s ON s.month = raw.month AND s.reason IS NULL
GROUP BY ALL
