WITH kept AS MATERIALIZED (SELECT * FROM curate_flights),
pairs AS (
    SELECT count(*) AS flights FROM kept GROUP BY airline_code, origin
    HAVING count(*) >= least(500, (SELECT count(*) FROM kept) / 2000)
)
SELECT 'overall_kpis' AS mart, 1::BIGINT AS row_count, count(*) AS flights FROM kept
UNION ALL SELECT 'airline_metrics', count(DISTINCT airline_code), count(*) FROM kept
UNION ALL SELECT 'airport_metrics', count(DISTINCT origin), count(*) FROM kept
UNION ALL SELECT 'route_metrics', count(DISTINCT (origin, destination)), count(*) FROM kept
UNION ALL SELECT 'time_trends', count(DISTINCT (year, month)) + count(DISTINCT day_of_week)
                 + count(DISTINCT sched_dep_hour) + count(DISTINCT season), 4 * count(*) FROM kept
UNION ALL SELECT 'delay_distribution', count(DISTINCT delay_category), count(is_delayed) FROM kept
UNION ALL SELECT 'delay_causes', 5, NULL
UNION ALL SELECT 'airline_airport_metrics', count(*), coalesce(sum(flights), 0)::BIGINT FROM pairs
