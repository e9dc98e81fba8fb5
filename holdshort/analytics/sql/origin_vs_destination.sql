SELECT airport_code, count(*) FILTER (leaving) AS departures, count(*) FILTER (NOT leaving) AS arrivals,
       100 * avg(late) FILTER (leaving) AS outbound_delay_rate,
       100 * avg(late) FILTER (NOT leaving) AS inbound_delay_rate,
       avg(arr) FILTER (leaving) AS outbound_avg_delay,
       avg(arr) FILTER (NOT leaving) AS inbound_avg_delay
FROM (SELECT unnest([origin_airport, destination_airport]) AS airport_code,
             unnest([true, false]) AS leaving, late, arr
      FROM flight_facts)
GROUP BY airport_code
