SELECT leg_number, count(*) AS flights, 100 * avg(late) AS delay_rate, avg(arr) AS avg_arr_delay
FROM chained_facts WHERE late IS NOT NULL AND prev_arr_delay IS NOT NULL AND leg_number <= 8
GROUP BY leg_number
