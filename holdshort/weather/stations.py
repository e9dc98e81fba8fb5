"""Map each airport to a weather station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdshort.functions.text import parse_decimal
from holdshort.operators.nearest import find_nearest_site
from holdshort.operators.ordering import top_n_per_group
from holdshort.sources.scratch import materialize

STUDY_YEAR = 2015

STATION_MAP_SCHEMA = "airport_code string, station_id string, station_name string, method string, distance_km double"


def filter_active_stations(stations: DataFrame, year: int = STUDY_YEAR) -> DataFrame:
    """Keep stations that have coordinates and were in service for the entire year."""
    numeric_columns = {
        name: parse_decimal(name) for name in ("lat", "lon", "begin_date", "end_date")
    }
    return stations.withColumns(numeric_columns).filter(
        f"begin_date <= {year}0101 AND end_date >= {year}1231"
        " AND lat IS NOT NULL AND lon IS NOT NULL"
    )


def match_stations(
    airports: DataFrame, stations: DataFrame, year: int = STUDY_YEAR
) -> DataFrame:
    """Match each airport to a station and record the match `method`.

    Mainland airports match on the station's call sign, K plus the IATA code ('icao'). Unmatched
    airports with coordinates fall back to the nearest active station ('nearest').
    """
    active_stations = filter_active_stations(stations, year)
    icao_candidates = airports.select("iata_code").join(
        active_stations, expr("trim(icao) = 'K' || iata_code")
    )
    by_call_sign = top_n_per_group(
        icao_candidates, ["iata_code"], [desc("end_date"), "usaf", "wban"]
    )

    unmatched_airports = (
        airports.join(
            active_stations, expr("trim(icao) = 'K' || iata_code"), "left_anti"
        )
        .selectExpr("iata_code", "latitude AS lat", "longitude AS lon")
        .filter("lat IS NOT NULL AND lon IS NOT NULL")
    )
    by_distance = find_nearest_site(
        unmatched_airports, active_stations, ["usaf", "wban", "station_name"]
    )

    station_exprs = (
        "iata_code AS airport_code",
        "usaf || wban AS station_id",
        "station_name",
    )
    icao_matches = by_call_sign.selectExpr(
        *station_exprs, "'icao' AS method", "double(NULL) AS distance_km"
    )
    return materialize(
        icao_matches.union(
            by_distance.selectExpr(*station_exprs, "'nearest'", "distance_km")
        ),
        "station-map",
    )
