"""Exact geospatial nearest-neighbour join that uses a grid index to avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from holdshort.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector

# Cell edge lengths of the nested 3D grids around the unit sphere, from a single cell that
# contains the whole sphere down to cells of about 6 km.
_CELL_SIZES = tuple(4.0 / 4**level for level in range(7))
_CELL_SIZES_SQL = f"array({', '.join(f'{size}d' for size in _CELL_SIZES)})"
_SEARCH_CELL_SIZE_SQL = f"array_min(filter({_CELL_SIZES_SQL}, size -> size >= radius))"
_CELL_KEY = ["size", "cube_x", "cube_y", "cube_z"]

# Added to every search radius to allow for floating-point error in the unit vectors.
_EPSILON = 1e-9


def find_nearest_site(
    points: DataFrame, sites: DataFrame, site_columns: Sequence[str]
) -> DataFrame:
    """Join each point to its nearest site, with no distance limit, and add `distance_km`.

    Both inputs must have `lat` and `lon`. Ties are broken by `site_columns`, ascending. One site
    from each grid cell containing a point gives an upper bound on the distance, and only cells
    within that bound are searched. Identical points and co-located sites are deduplicated.
    """
    site_coords = sites.selectExpr("lat AS site_lat", "lon AS site_lon", *site_columns)
    first_site = F.min(struct(*site_columns)).alias("site")
    unique_sites = site_coords.groupBy("site_lat", "site_lon").agg(first_site)
    return (
        _get_search_cells(points, site_coords)
        .join(_assign_grid_cells(unique_sites, "site_lat", "site_lon"), _CELL_KEY)
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "site_lat", "site_lon")
        )
        .groupBy(points.columns)
        .agg(expr("min(struct(distance_km, site)) AS best"))
        .selectExpr(*points.columns, "best.site.*", "best.distance_km")
    )


def _get_search_cells(points: DataFrame, sites: DataFrame) -> DataFrame:
    representative_sites = (
        _assign_grid_cells(sites, "site_lat", "site_lon")
        .select(*_CELL_KEY, "site_lat", "site_lon")
        .dropDuplicates(_CELL_KEY)
    )
    angle = great_circle_km("lat", "lon", "site_lat", "site_lon") / EARTH_RADIUS_KM
    # An arc is never shorter than its chord, so the angle also bounds the Euclidean distance.
    search_cells = (
        _assign_grid_cells(points, "lat", "lon")
        .join(representative_sites, _CELL_KEY)
        .groupBy(points.columns)
        .agg((F.min(angle) + _EPSILON).alias("radius"))
        .withColumns(
            {"size": expr(_SEARCH_CELL_SIZE_SQL), "at": unit_vector("lat", "lon")}
        )
    )
    for axis in "xyz":
        bounds = ", ".join(
            f"floor((at.{axis} + 1 {sign} radius) / size)" for sign in "-+"
        )
        search_cells = search_cells.withColumn(
            f"cube_{axis}", expr(f"explode(sequence({bounds}))")
        )
    return search_cells.select(*points.columns, *_CELL_KEY)


def _assign_grid_cells(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Explode each row into one row per grid level, with the cell containing its coordinates."""
    cell_exprs = [f"floor((at.{axis} + 1) / size) AS cube_{axis}" for axis in "xyz"]
    return (
        df.withColumn("at", unit_vector(lat, lon))
        .withColumn("size", expr(f"explode({_CELL_SIZES_SQL})"))
        .selectExpr(*df.columns, "size", *cell_exprs)
    )
