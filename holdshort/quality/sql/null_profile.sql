WITH counts AS (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM flights)
SELECT column_name, nulls, 100 * nulls / nullif((SELECT count(*) FROM flights), 0) AS null_pct,
       row_number() OVER (ORDER BY nulls DESC, column_name)::INT AS position
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE nulls)
