SELECT month, count(*) AS flights, count(*) FILTER (length(origin_airport) = 3) AS three_char,
       count(*) - three_char AS other_format, count(*) - count(iata_code) AS unmatched,
       100 * unmatched / count(*) AS unmatched_pct
FROM flights LEFT JOIN airports ON iata_code = origin_airport GROUP BY month
