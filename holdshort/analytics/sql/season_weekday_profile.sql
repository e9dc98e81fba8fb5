SELECT season,
       CASE day_of_week WHEN 1 THEN '1 Mon' WHEN 2 THEN '2 Tue' WHEN 3 THEN '3 Wed'
            WHEN 4 THEN '4 Thu' WHEN 5 THEN '5 Fri' WHEN 6 THEN '6 Sat' ELSE '7 Sun' END AS day_label,
       count(*) AS flights, avg(dep) AS avg_dep_delay, 100 * avg(late) AS delay_rate
FROM flight_facts WHERE completed GROUP BY 1, 2
