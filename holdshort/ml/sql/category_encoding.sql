WITH labelled AS (SELECT * FROM unique_facts WHERE late IS NOT NULL),
seen AS (
    SELECT category, level, count(*) AS times
    FROM (SELECT unnest([1, 2, 3]) AS category, unnest([airline, time_of_day, season]) AS level
          FROM labelled WHERE month <= 9)
    WHERE level IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT coalesce(list(level ORDER BY times DESC, level) FILTER (category = 1), []) AS a,
           coalesce(list(level ORDER BY times DESC, level) FILTER (category = 2), []) AS t,
           coalesce(list(level ORDER BY times DESC, level) FILTER (category = 3), []) AS s
    FROM seen
)
SELECT year, month, day, airline, flight_number, origin_airport, scheduled_departure,
       coalesce(list_position(a, airline) - 1, len(a))::INT AS airline_idx,
       coalesce(list_position(t, time_of_day) - 1, len(t))::INT AS time_of_day_idx,
       coalesce(list_position(s, season) - 1, len(s))::INT AS season_idx,
       [airline_idx, len(a) + 1 + time_of_day_idx, len(a) + len(t) + 2 + season_idx]::INT[]
           AS hot_positions,
       (len(a) + len(t) + len(s) + 3)::INT AS vector_size
FROM labelled JOIN levels ON true
