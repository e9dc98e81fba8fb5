SELECT count(*) AS flights, count(prev_arr_delay) AS with_inbound,
       100 * count(prev_arr_delay) / nullif(count(*), 0) AS inbound_pct,
       count(*) FILTER (leg_number = 1) AS first_legs, count(*) - count(leg_number) AS unchained,
       count(*) FILTER (prev_status = 'cancelled') AS after_cancelled_leg,
       count(prev_arr_delay) FILTER (arr IS NOT NULL) AS pairs,
       CASE WHEN isfinite(corr(prev_arr_delay, arr)) THEN corr(prev_arr_delay, arr) END AS correlation
FROM chained_facts
