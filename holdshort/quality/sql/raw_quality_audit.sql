WITH counts AS (
    SELECT count(*) AS total,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) AS exact_duplicates,
           count(*) - count(DISTINCT (year, month, day, airline, flight_number, origin_airport,
                                      scheduled_departure)) AS key_collisions,
           count(*) FILTER (length(origin_airport) <> 3) AS non_iata_origin,
           count(*) FILTER (iata_code IS NULL) AS unmatched_origin,
           count(iata_code) FILTER (latitude IS NULL OR longitude IS NULL)
               AS origin_without_coordinates,
           count(*) FILTER (f.cancelled = 1) AS cancelled, count(*) FILTER (diverted = 1) AS diverted,
           count(departure_delay) FILTER (f.cancelled = 1) AS cancelled_after_pushback,
           count(*) - count(tail_number) AS null_tail_number,
           count(*) - count(arrival_delay) AS null_arrival_delay,
           count(*) FILTER (departure_delay < 0) AS departed_early,
           count(*) FILTER (departure_delay BETWEEN 0 AND 15) AS departed_on_time,
           count(*) FILTER (departure_delay > 15) AS departed_late
    FROM flights f LEFT JOIN airports ON iata_code = origin_airport
)
SELECT finding, affected, 100 * affected / nullif((SELECT total FROM counts), 0) AS pct
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME finding VALUE affected)
