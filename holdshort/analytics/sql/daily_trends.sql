SELECT flight_date, count(*) AS total_flights, count(*) FILTER (late = 1) AS delayed_flights,
       100 * avg(late) AS delay_rate, avg(arr) AS avg_delay, avg(dep) AS avg_dep_delay,
       100 * avg((status = 'cancelled')::INT) AS cancellation_rate,
       (SELECT 100 * avg(w.late) FROM flight_facts w
        WHERE w.flight_date BETWEEN f.flight_date - 6 AND f.flight_date) AS delay_rate_7d,
       (SELECT count(DISTINCT w.flight_date)::INT FROM flight_facts w
        WHERE w.flight_date BETWEEN f.flight_date - 6 AND f.flight_date) AS days_7d
FROM flight_facts f WHERE flight_date IS NOT NULL GROUP BY flight_date
