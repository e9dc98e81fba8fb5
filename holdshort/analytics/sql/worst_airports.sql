WITH rated AS (
    SELECT iata_code AS airport_code, airport AS airport_name, city, state, count(*) AS departures,
           avg(dep) AS avg_dep_delay, 100 * sum(late) / count(late) AS delay_rate
    FROM flight_facts JOIN airports ON iata_code = origin_airport
    WHERE completed GROUP BY ALL HAVING count(late) > 0
)
SELECT 'gated' AS ranking, row_number() OVER (ORDER BY delay_rate DESC, airport_code)::INT AS position, *
FROM rated WHERE departures >= least(10000, (SELECT count(*) FROM flights) / 100)
QUALIFY position <= 10
UNION ALL
SELECT 'ungated', row_number() OVER (ORDER BY delay_rate DESC, airport_code)::INT AS position, *
FROM rated QUALIFY position <= 5
