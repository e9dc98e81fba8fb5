SELECT metric, airline_code, metric_value,
       CASE WHEN metric_value IS NOT NULL THEN rank() OVER (
           PARTITION BY metric
           ORDER BY CASE WHEN metric IN ('total_flights', 'on_time_pct') THEN -metric_value
                         ELSE metric_value END)::INT END AS metric_rank
FROM airline_measures
