"""Most probable paths in a directed graph whose edges are weighted by success probability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from holdshort.sources.scratch import materialize


def find_most_probable_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the best `path` and its `chance` from each `origin` to every reachable `destination`.

    `edges` has `origin`, `destination` and a probability, `chance`, from 0 to 1. A path's
    probability is the product over its edges. Each iteration extends only the paths improved by
    the previous one, until convergence. Ties are broken in favour of the shorter path.
    """
    next_edges = edges.selectExpr(
        "origin AS destination", "destination AS next", "chance AS step"
    )
    best_paths = materialize(
        edges.join(origins, "origin", "left_semi")
        .filter("origin != destination")
        .selectExpr(
            "origin", "destination", "chance", "array(origin, destination) AS path"
        )
        .withColumn("improved", lit(True)),
        "paths",
    )
    while not best_paths.filter("improved").isEmpty():
        extended_paths = (
            best_paths.filter("improved")
            .join(next_edges, "destination")
            .filter("NOT array_contains(path, next)")
            .selectExpr(
                "origin", "next", "chance * step", "array_append(path, next)", "true"
            )
        )
        ranking_key = (
            "struct(chance, -size(path) AS brevity, NOT improved AS known, path)"
        )
        best_paths = materialize(
            best_paths.withColumn("improved", lit(False))
            .union(extended_paths)
            .groupBy("origin", "destination")
            .agg(expr(f"max({ranking_key}) AS it"))
            .selectExpr(
                "origin", "destination", "it.chance", "it.path", "NOT it.known improved"
            ),
            "paths",
        )
    return best_paths.drop("improved")
