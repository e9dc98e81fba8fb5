SELECT CASE WHEN prev_arr_delay < 0 THEN 1 WHEN prev_arr_delay < 15 THEN 2
            WHEN prev_arr_delay < 30 THEN 3 WHEN prev_arr_delay < 60 THEN 4
            WHEN prev_arr_delay < 120 THEN 5 ELSE 6 END AS band,
       count(*) AS flights, 100 * avg(late) AS delay_rate,
       (SELECT 100 * avg(late) FROM chained_facts) AS network_rate,
       100 * avg(late) - (SELECT 100 * avg(late) FROM chained_facts) AS lift_pp
FROM chained_facts WHERE late IS NOT NULL AND prev_arr_delay IS NOT NULL
GROUP BY band HAVING count(*) >= 100
