SELECT kind, side,
       row_number() OVER (PARTITION BY kind, side
                          ORDER BY if(side = 'best', delay_rate, -delay_rate), code)::INT AS position,
       code, total_flights, delay_rate
FROM (
    SELECT 'airline' AS kind, airline_code AS code, total_flights, delay_rate FROM airline_metrics
    UNION ALL
    SELECT 'airport', airport_code, total_flights, delay_rate FROM airport_metrics
    WHERE meets_min_sample
), (VALUES ('best'), ('worst')) sides(side)
WHERE delay_rate IS NOT NULL
QUALIFY position <= 5
