SELECT CASE WHEN scheduled_turnaround < 45 THEN '1. under 45 min'
            WHEN scheduled_turnaround < 90 THEN '2. 45-90 min'
            WHEN scheduled_turnaround < 180 THEN '3. 90-180 min' ELSE '4. over 3 hours' END AS turn_band,
       count(*) AS flights, 100 * avg(late) AS delay_rate
FROM chained_facts
WHERE late IS NOT NULL AND prev_arr_delay IS NOT NULL AND scheduled_turnaround BETWEEN 0 AND 600
GROUP BY turn_band
