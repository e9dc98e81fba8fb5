WITH cells AS (
    SELECT origin_airport, dep_hour, count(*) AS flown, 100 * sum(late) / count(late) AS rate
    FROM flight_facts WHERE completed AND dep_hour IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= least(100, max(all_rows) / 10000)
)
SELECT origin_airport AS airport_code, dep_hour AS peak_delay_hour, rate AS peak_delay_rate,
       max(flown) OVER airport / sum(flown) OVER airport AS peak_hour_congestion_ratio
FROM cells WINDOW airport AS (PARTITION BY origin_airport)
QUALIFY row_number() OVER (airport ORDER BY rate DESC NULLS LAST, dep_hour) = 1
