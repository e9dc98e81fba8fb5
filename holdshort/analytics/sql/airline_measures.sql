-- Six measures of each airline, one row for each.
SELECT airline_code,
       unnest(['total_flights', 'delay_rate', 'on_time_pct', 'cancellation_rate', 'avg_arr_delay',
               'avg_dep_delay']) AS metric,
       unnest([total_flights, delay_rate, on_time_pct, cancellation_rate, avg_arr_delay,
               avg_dep_delay]) AS metric_value
FROM airline_metrics
