"""Set similarity self-join using a forest of R-trees over count vectors, stored as DataFrames.

Each set is represented as a point whose coordinates are its token counts per hash group. The
overlap of two sets is at most the sum of their element-wise minima. The same sum over the upper
corners of two bounding boxes bounds every pair of points in them, so a top-down traversal can
prune whole pairs of subtrees.

Each cell has its own tree, and each level of the forest is a table with one row per node. A task
holds at most two nodes of a cell at a time, regardless of the cell's size.

A bounding box is a struct with the fields below. A point is a box containing a single set.

    id         id of the set, or of the child node on the level below
    component  connected component that all its sets are known to share; null if there is none
    size       size of its smallest set
    rest       maximum tokens that any of its sets can share with a candidate from this cell
    counts     element-wise maximum (upper corner) of its count vectors
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit

from holdshort.llm.groups import with_running_total
from holdshort.sources.scratch import materialize

FANOUT = 16


def may_match_sql(a: str, b: str, percent: int) -> str:
    """Return SQL testing whether two boxes may hold sets with Jaccard similarity >= `percent`%."""
    summed_minima = f"aggregate(zip_with({a}.counts, {b}.counts, (x, y) -> least(x, y)), 0L, (s, x) -> s + x)"
    overlap_bounds = (f"least({a}.rest, {b}.rest)", summed_minima)
    return " AND ".join(
        meets_threshold_sql(bound, f"{a}.size + {b}.size", percent)
        for bound in overlap_bounds
    )


def meets_threshold_sql(overlap: str, summed_sizes: str, percent: int) -> str:
    """Return SQL testing whether `overlap` is >= `percent`% of the union, in exact arithmetic."""
    return f"{100 + percent}L * {overlap} >= {percent}L * ({summed_sizes})"


def find_candidate_pairs(
    points: DataFrame, max_cell_size: int, groups: int, percent: int
) -> DataFrame:
    """Return the pairs of set ids `a` < `b` that share a cell and satisfy `may_match_sql`.

    Pairs already in the same component are excluded. `points` must contain `cell`, `members`
    (the cell size) and the bounding box fields.
    """
    levels = _bulk_load(points, max_cell_size, groups)
    pairs = None
    for height, nodes in reversed(list(enumerate(levels, start=1))):
        roots = nodes.filter(col("members") <= FANOUT**height)
        roots = roots.selectExpr("cell", "node AS a", "node AS b")
        pairs = _descend(roots if pairs is None else pairs.union(roots), nodes, percent)
    return (
        pairs.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _bulk_load(points: DataFrame, max_cell_size: int, groups: int) -> list[DataFrame]:
    """Build the levels bottom-up, sorting similar points together to pack them into full nodes."""
    # Comparing each coordinate with the mean gives the first digit of a Z-order curve.
    orthant = f"concat_ws('', transform(counts, x -> int(x * {groups}L > size)))"
    keyed_points = points.selectExpr(
        "*", "floor(log(1.1, size)) AS scale", f"{orthant} AS orthant"
    )
    sort_keys = ["component", "scale", "orthant", "id"]
    entries = with_running_total(
        keyed_points, ["cell"], sort_keys, lit(1), "node"
    ).selectExpr(
        "cell", "members", "node", "struct(id, component, size, rest, counts) AS box"
    )
    upper_corner = ", ".join(f"max(box.counts[{group}])" for group in range(groups))
    is_single_component = (
        "count(box.component) = count(*) AND min(box.component) = max(box.component)"
    )
    bounding_box = (
        f"struct(parent AS id, if({is_single_component}, min(box.component), NULL) AS component,"
        f" min(box.size) AS size, max(box.rest) AS rest, array({upper_corner}) AS counts) AS box"
    )
    levels: list[DataFrame] = []
    while not levels or FANOUT ** len(levels) < max_cell_size:
        nodes = (
            entries.filter(col("members") > FANOUT ** len(levels))
            .withColumn("parent", expr(f"node div {FANOUT}"))
            .groupBy("cell", "members", "parent")
            .agg(collect_list("box").alias("children"), expr(bounding_box))
            .withColumnRenamed("parent", "node")
        )
        levels.append(entries := materialize(nodes, "nodes"))
    return levels


def _descend(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that cannot contain a new match."""
    needs_comparison = (
        "(a != b OR x.id <= y.id) AND (x.component = y.component) IS NOT TRUE"
    )
    candidate_ids = f"filter(of_b, y -> {needs_comparison} AND {may_match_sql('x', 'y', percent)}).id"
    child_pairs = f"transform(of_a, x -> transform({candidate_ids}, id -> struct(x.id AS a, id AS b)))"
    for side in "ab":
        children = nodes.selectExpr("cell", f"node AS {side}", f"children AS of_{side}")
        pairs = pairs.join(children, ["cell", side])
    return pairs.selectExpr("cell", f"inline(flatten({child_pairs}))")
