WITH known AS (
    SELECT origin_airport, destination_airport, min(distance) AS distance
    FROM flights WHERE month <> 10 GROUP BY ALL
),
judged AS (
    SELECT o.iata_code AS airport_code, count(*) AS flights,
           count(*) FILTER (abs(f.distance::BIGINT - k.distance) <= 1) AS agreeing
    FROM flights f
    LEFT JOIN airport_code_recovery o ON o.old_code = f.origin_airport
    LEFT JOIN airport_code_recovery d ON d.old_code = f.destination_airport
    LEFT JOIN known k ON k.origin_airport = o.iata_code AND k.destination_airport = d.iata_code
    WHERE f.month = 10 GROUP BY ALL
)
SELECT *, 100 * agreeing / flights AS pct_ok, pct_ok < 95 AS weak,
       100 * sum(agreeing) OVER () / sum(flights) OVER () AS overall_pct,
       overall_pct > 99 AS accepted
FROM judged
