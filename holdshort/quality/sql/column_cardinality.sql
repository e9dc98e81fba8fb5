WITH counts AS (
    SELECT {known: count(DISTINCT COLUMNS('^(airline|.*_airport|tail_number|cancellation_reason|month|day_of_week)$')),
            gaps: count(*) > count(COLUMNS('^(airline|.*_airport|tail_number|cancellation_reason|month|day_of_week)$'))}
               AS "\0"
    FROM flights
)
SELECT column_name, found.known + found.gaps::INT AS distinct_values, found.gaps AS has_null
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE found)
