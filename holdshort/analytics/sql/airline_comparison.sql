SELECT a.airline_code AS airline_a, b.airline_code AS airline_b, a.metric,
       a.metric_value AS value_a, b.metric_value AS value_b,
       CASE WHEN a.metric <> 'total_flights' THEN b.metric_value - a.metric_value END AS delta
FROM airline_measures a JOIN airline_measures b
    ON a.metric = b.metric AND a.airline_code < b.airline_code
WHERE a.metric <> 'avg_dep_delay'
