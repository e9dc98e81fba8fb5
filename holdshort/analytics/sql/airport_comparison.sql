WITH placed AS (
    SELECT airport_code, row_number() OVER (ORDER BY total_flights DESC, airport_code) AS place,
           unnest(['total_flights', 'delay_rate', 'on_time_pct', 'cancellation_rate',
                   'avg_arr_delay']) AS metric,
           unnest([total_flights, delay_rate, 100 - delay_rate, cancellation_rate, avg_delay])
               AS figure
    FROM airport_metrics
)
SELECT a.airport_code AS airport_a, b.airport_code AS airport_b, metric, a.figure AS value_a,
       b.figure AS value_b, CASE WHEN metric <> 'total_flights' THEN value_b - value_a END AS delta
FROM placed a JOIN placed b USING (metric) WHERE a.place = 1 AND b.place = 2
