WITH stages(stage_no, stage, row_count) AS (
    SELECT 1, 'raw', count(*) FROM flights
    UNION ALL SELECT 2, 'codes_recovered', count(*) FROM flights
    UNION ALL SELECT 3, 'deduplicated', count(*) FROM screened_facts
    UNION ALL SELECT 4, 'times_valid', count(*) FROM screened_facts
              WHERE reason IS DISTINCT FROM 'invalid_time'
    UNION ALL SELECT 5, 'airlines_matched', count(*) FROM screened_facts
              WHERE reason IS NULL OR reason = 'unknown_airport'
    UNION ALL SELECT 6, 'airports_matched', count(*) FROM screened_facts WHERE reason IS NULL
)
SELECT *, coalesce(row_count - lag(row_count) OVER (ORDER BY stage_no), 0) AS delta,
       100 * row_count / nullif(max(row_count) OVER (), 0) AS retained_pct
FROM stages
