WITH used AS (
    SELECT late, 1 AS "all", COLUMNS('^wx_') FROM facts_with_weather
    WHERE late IS NOT NULL AND temp_c IS NOT NULL
)
SELECT phenomenon, count(*) AS flights, 100 * sum(late) / count(*) AS delay_rate,
       delay_rate - (SELECT 100 * sum(late) / count(*) FROM used) AS lift_pp
FROM (UNPIVOT used ON COLUMNS(* EXCLUDE late) INTO NAME phenomenon VALUE present)
WHERE present = 1 GROUP BY phenomenon HAVING phenomenon = 'all' OR count(*) >= 500
