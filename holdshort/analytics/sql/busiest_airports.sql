SELECT row_number() OVER (ORDER BY count(*) DESC, origin_airport)::INT AS position,
       origin_airport AS airport_code, count(*) AS departures,
       100 * count(*) / max(all_rows) AS share_pct, avg(arrival_delay) AS avg_arr_delay,
       max(arrival_delay) AS max_arr_delay
FROM flight_facts GROUP BY origin_airport QUALIFY position <= 10
