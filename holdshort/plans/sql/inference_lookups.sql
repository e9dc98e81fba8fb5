WITH usable AS (SELECT * FROM flight_facts WHERE late IS NOT NULL),
keyed(lookup, key1, key2, late) AS (
    SELECT 'origin', origin_airport, '', late FROM usable
    UNION ALL SELECT 'destination', destination_airport, '', late FROM usable
    UNION ALL SELECT 'airline', airline, '', late FROM usable
    UNION ALL SELECT 'route', origin_airport, destination_airport, late FROM usable
    UNION ALL SELECT 'origin_hour', origin_airport, dep_hour::VARCHAR, late FROM usable
              WHERE dep_hour IS NOT NULL
    UNION ALL SELECT 'airline_origin', airline, origin_airport, late FROM usable
    UNION ALL SELECT 'global', '', '', late FROM usable
)
SELECT lookup, key1, key2, count(*) AS flights,
       (sum(late) + 100 * (SELECT avg(late) FROM usable)) / (count(*) + 100) AS rate
FROM keyed GROUP BY lookup, key1, key2
