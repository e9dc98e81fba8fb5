SELECT state, iata_code AS airport_code, count(*) AS flights,
       100 * sum(late) / count(late) AS delay_rate
FROM flight_facts JOIN airports ON iata_code = origin_airport
WHERE completed AND state IS NOT NULL
GROUP BY 1, 2 HAVING count(late) > 0 AND count(*) >= least(5000, max(all_rows) / 200)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY delay_rate DESC, iata_code) = 1
