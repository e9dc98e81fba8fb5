-- Every source row with the facts that most statements need. `late` is null unless the flight
-- was completed and its arrival delay is known.
SELECT *,
       coalesce(cancelled, 0) <> 1 AND coalesce(diverted, 0) <> 1 AS completed,
       CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
            ELSE 'completed' END AS status,
       CASE WHEN completed THEN arrival_delay END AS arr,
       CASE WHEN completed THEN departure_delay END AS dep,
       (arr >= 15)::INT AS late,
       CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
            THEN scheduled_departure // 100 % 24 END AS dep_hour,
       CASE WHEN year BETWEEN 1 AND 9999
            THEN try_cast(printf('%04d-%d-%d', year, month, day) AS DATE) END AS flight_date,
       CASE WHEN dep_hour < 6 THEN 'night' WHEN dep_hour < 12 THEN 'morning'
            WHEN dep_hour < 18 THEN 'afternoon' WHEN dep_hour < 24 THEN 'evening' END AS time_of_day,
       CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
            WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       CASE cancellation_reason WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END AS decoded_reason,
       CASE WHEN arr < 0 THEN 1 WHEN arr < 15 THEN 2 WHEN arr < 30 THEN 3 WHEN arr < 60 THEN 4
            WHEN arr < 120 THEN 5 WHEN arr >= 120 THEN 6 END AS bucket_order,
       ['early', 'on_time', '15-30 min', '30-60 min', '1-2 hours', '2+ hours'][bucket_order]
           AS delay_category,
       list_transform(
           [scheduled_departure, departure_time, scheduled_arrival, arrival_time],
           lambda t: CASE WHEN t BETWEEN 0 AND 2400 AND t % 100 < 60
                          THEN (t // 100 * 60 + t % 100) % 1440 END) AS minutes,
       count(*) OVER () AS all_rows
FROM flights
