SELECT request_id,
       CASE WHEN reliability_rank IS NOT NULL THEN 'ranked' WHEN route IS NULL THEN 'not_flown'
            ELSE 'not_ranked' END AS status,
       coalesce(total_flights, 0) AS total_flights, delay_rate, reliability_rank,
       (SELECT count(reliability_rank) FROM route_metrics) AS ranked_routes
FROM risk_requests LEFT JOIN route_metrics USING (origin, destination)
