WITH numbers AS (
    SELECT usaf, wban, station_name, icao,
           list_transform([begin_date, end_date, lat, lon], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                    THEN try_cast(text AS DOUBLE) END) AS n
    FROM stations
),
active AS (
    SELECT usaf, wban, station_name, icao, n[2] AS end_date, n[3] AS lat, n[4] AS lon
    FROM numbers WHERE n[1] <= 20150101 AND n[2] >= 20151231 AND n[3] + n[4] IS NOT NULL
),
own AS (
    SELECT iata_code AS airport_code, usaf || wban AS station_id, station_name, 'icao' AS method,
           NULL::DOUBLE AS distance_km
    FROM airports JOIN active ON trim(icao, ' ') = 'K' || iata_code
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY end_date DESC, usaf, wban) = 1
)
SELECT * FROM own
UNION ALL
SELECT iata_code, usaf || wban, station_name, 'nearest',
       2 * 6371 * asin(sqrt(greatest(0, least(1, pow(sin(radians(lat - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)
       )))) AS km
FROM airports JOIN active ON latitude + longitude IS NOT NULL
WHERE iata_code NOT IN (SELECT airport_code FROM own)
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY km, usaf, wban) = 1
