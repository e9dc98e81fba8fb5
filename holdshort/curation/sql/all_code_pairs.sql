-- Every numeric code scored against every candidate, by brute force.
WITH prints AS (
    SELECT is_old, code, list(DISTINCT distance) AS distances, count(*) AS seen
    FROM (SELECT month = 10 AS is_old, unnest([origin_airport, destination_airport]) AS code, distance
          FROM flights)
    GROUP BY ALL
)
SELECT o.code AS old_code, c.code AS iata_code, len(o.distances)::INT AS old_distances,
       o.seen AS old_volume,
       len(list_intersect(o.distances, c.distances)) / len(o.distances) AS containment,
       least(o.seen, c.seen / 11) / greatest(o.seen, c.seen / 11) AS vol_sim,
       0.6::DOUBLE * containment + 0.4::DOUBLE * vol_sim AS score
FROM prints o JOIN prints c ON o.is_old AND NOT c.is_old
