WITH ranked AS (
    SELECT origin_airport AS origin, destination_airport AS destination, count(*) AS flights,
           avg(arr) AS avg_delay, 100 * sum(late) / count(late) AS delay_rate,
           rank() OVER (ORDER BY delay_rate)::INT AS best_rank,
           rank() OVER (ORDER BY delay_rate DESC)::INT AS worst_rank
    FROM flight_facts WHERE completed
    GROUP BY 1, 2 HAVING count(late) > 0 AND count(*) >= least(1000, max(all_rows) / 1000)
)
SELECT 'best' AS side, row_number() OVER (ORDER BY delay_rate, origin, destination)::INT AS position, *
FROM ranked QUALIFY position <= 15
UNION ALL
SELECT 'worst', row_number() OVER (ORDER BY delay_rate DESC, origin, destination)::INT AS position, *
FROM ranked QUALIFY position <= 15
