SELECT airline AS airline_code, year, month, count(*) AS total_flights, avg(arr) AS avg_arr_delay,
       100 * sum(late) / count(late) AS delay_rate,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate,
       delay_rate - 100 * sum(sum(late)) OVER same_month / sum(count(late)) OVER same_month
           AS vs_network_pp,
       CASE WHEN count(late) > 0
            THEN rank() OVER (same_month ORDER BY 100 * sum(late) / count(late))::INT END
           AS rank_in_month
FROM flight_facts GROUP BY 1, 2, 3 WINDOW same_month AS (PARTITION BY year, month)
