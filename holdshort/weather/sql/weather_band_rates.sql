WITH used AS (SELECT * FROM facts_with_weather WHERE late IS NOT NULL AND temp_c IS NOT NULL),
banded(measure, band, late) AS (
    SELECT 'visibility', 1 + (visibility_m >= 1600)::INT + (visibility_m >= 4800)::INT
                           + (visibility_m >= 9999)::INT, late FROM used
    UNION ALL
    SELECT 'wind', 1 + (round(wind_speed, 6) >= 3)::INT + (round(wind_speed, 6) >= 8)::INT
                     + (round(wind_speed, 6) >= 13)::INT, late FROM used
)
SELECT measure, band, count(*) AS flights, 100 * avg(late) AS delay_rate
FROM banded WHERE band IS NOT NULL GROUP BY 1, 2
