SELECT airline AS airline_code, delay_category AS delay_bucket, bucket_order, count(*) AS flights,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY airline) AS percentage
FROM flight_facts WHERE late IS NOT NULL GROUP BY 1, 2, 3
