"""Geospatial column functions. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points, in kilometres."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # Clamp to [0, 1]: floating-point error can push the term outside the domain of sqrt or asin.
    return expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine}))))"
    )


def unit_vector(lat: str, lon: str) -> Column:
    """Convert a point to an `(x, y, z)` unit vector, avoiding antimeridian and pole edge cases."""
    return expr(f"""struct(cos(radians({lat})) * cos(radians({lon})) AS x,
                   cos(radians({lat})) * sin(radians({lon})) AS y,
                   sin(radians({lat})) AS z)""")
