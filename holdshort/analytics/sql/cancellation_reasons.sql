SELECT decoded_reason AS reason, count(*) AS cancellations, count(departure_delay) AS after_pushback,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_cancellations
FROM flight_facts WHERE cancelled = 1 GROUP BY 1
