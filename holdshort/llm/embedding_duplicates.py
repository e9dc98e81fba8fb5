"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

A minimum cosine similarity is equivalent to a maximum squared distance between unit vectors. The
vectors are randomly rotated to spread their variance over all axes, then split into blocks of a few
axes. A similar pair must be within the block's proportional share of that squared distance in at
least one block.

1. Candidate generation: in each block, a grid partitions the vectors into tiles, and a range join
   per tile flags those in a candidate pair. Only the block's coordinates are shuffled.
2. Verification: flagged points are joined to their full vectors, and candidate pairs are verified
   in double precision. A pair is counted only in the first block that finds it, and in one cell of
   that block's grid. Each tile returns link counts and a spanning forest instead of its pairs.

Rotated coordinates are quantised to integers once, with the distance bound widened to compensate,
so all tasks agree on which of them counts a pair. Identical vectors are deduplicated first. Large
cells are split into parts, with one tile per pair of parts, to bound task memory. Work within a
dense cluster of distinct vectors is quadratic, which exact link counts require.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, monotonically_increasing_id

from holdshort.llm import runs
from holdshort.llm.components import (
    connected_components,
    min_reachable_nodes,
    with_component,
)
from holdshort.llm.words import mix64
from holdshort.llm.workers import Batches, map_batches, map_groups
from holdshort.sources.scratch import materialize

# Norm of a unit vector in quantised coordinates.
_QUANTISATION_SCALE = 1 << 14
_ROWS_PER_BATCH = 256
_TILE_KEYS = ["group", "block", "cell", "first_part", "second_part"]


@dataclass(frozen=True)
class CosineSettings:
    """Cosine join settings. `cosine` is the minimum similarity; the rest only affect performance."""

    cosine: float = 0.98
    block_axes: int = 8
    tile_rows: int = 2048
    seed: int = 7

    def radius(self, num_blocks: int) -> int:
        """Return the per-block search radius, including a margin for quantisation error."""
        max_sq_distance = max(2 - 2 * self.cosine, 0) / num_blocks
        return (
            math.ceil(
                _QUANTISATION_SCALE * math.sqrt(max_sq_distance)
                + math.sqrt(self.block_axes)
            )
            + 1
        )


def embedding_groups(
    embeddings: DataFrame, nearness: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` and `kept` (lowest id in the component).

    An `embedding` is only compared to those with the same `label` and dimension. A row has no links
    if its id, label or vector is null, or the vector is empty, all zeros or contains a null or
    non-finite value. Rows with a null id are kept and have a null component. Duplicate rows link to
    each other, and rows sharing an id belong to the same component. Other columns are ignored.
    """
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "cast(embedding AS array<double>) AS vector",
    ).selectExpr(
        "vec_id",
        "vector",
        "struct(label, size(vector) AS length) AS group",
        f"if({is_valid}, unhex(md5(to_json(struct(label, vector)))), NULL) AS digest",
    )
    points = materialize(
        _distinct_points(rows.filter("digest IS NOT NULL"), nearness), "points"
    )
    matches = materialize(
        _verify_candidates(_find_candidates(points, nearness), points, nearness),
        "links",
    )

    neighbour_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    link_counts = points.join(neighbour_counts, "id", "left").selectExpr(
        "digest", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    rows_with_counts = materialize(
        rows.select("vec_id", "digest").join(link_counts, "digest", "left"), "counts"
    )
    edges = rows_with_counts.select("vec_id", "first_id").union(
        matches.select("first_id", "root_id")
    )
    return with_component(
        rows_with_counts, "vec_id", connected_components(edges), "component_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def _distinct_points(rows: DataFrame, nearness: CosineSettings) -> DataFrame:
    """Deduplicate vectors, adding `copies`, the group's `population` and `rotated` coordinates."""

    def rotate_and_quantise(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["vector"].value_lengths()
            for length in lengths.unique():
                subset = pa.table(batch.filter(pc.equal(lengths, length)))
                vectors, norms = _with_norms(subset["vector"])
                rotated = (
                    vectors
                    @ _rotation_matrix(length.as_py(), nearness)
                    * (_QUANTISATION_SCALE / norms[:, None])
                )
                quantised = runs.rows_as_lists(np.rint(rotated).astype(np.int16))
                yield from subset.append_column("rotated", quantised).to_batches()

    distinct = rows.groupBy("digest", "group", "vector").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    group_sizes = materialize(
        rows.groupBy("group").agg(count("*").alias("population")), "groups"
    )
    points = distinct.join(group_sizes, "group")
    rotated = map_batches(
        points, rotate_and_quantise, f"{points.schema.toDDL()}, rotated array<short>"
    )
    return rotated.withColumn("id", monotonically_increasing_id())


def _find_candidates(points: DataFrame, nearness: CosineSettings) -> DataFrame:
    """Return, for each tile, the `id` and `part` of every point in a candidate pair."""

    def explode_to_cells(batches: Batches) -> Batches:
        for batch in batches:
            grid_shapes = np.stack(
                [batch["rotated"].value_lengths(), _grid_depth(batch, nearness)], axis=1
            )
            for grid_shape in np.unique(grid_shapes, axis=0):
                subset = pa.table(batch.filter((grid_shapes == grid_shape).all(axis=1)))
                for start in range(0, len(subset), _ROWS_PER_BATCH):
                    yield from _assign_cells(
                        subset.slice(start, _ROWS_PER_BATCH), nearness
                    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for a, b in _range_join(
            tile, runs.as_matrix(tile["axes"]), tile["radius"][0].as_py()
        ):
            is_candidate[a] = is_candidate[b] = True
        return tile.select(output_columns).filter(is_candidate)

    group_ddl = points.select("group").schema.toDDL()
    schema = f"{group_ddl}, id long, block int, cell long, visiting long, radius int, axes array<short>"
    assignments = map_batches(
        points.select("group", "id", "population", "rotated"), explode_to_cells, schema
    )
    assignments = materialize(assignments, "cells")
    cell_keys = _TILE_KEYS[:3]
    cell_sizes = assignments.groupBy(*cell_keys).count().filter("count > 1")
    part_counts = cell_sizes.select(
        *cell_keys, ceil(col("count") / nearness.tile_rows).alias("parts")
    )
    tiles = (
        assignments.join(materialize(part_counts, "parts"), cell_keys)
        .selectExpr("*", "pmod(xxhash64(id), parts) AS part")
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS other")
        .selectExpr(
            "*",
            "least(part, other) AS first_part",
            "greatest(part, other) AS second_part",
        )
    )
    output_columns = [*_TILE_KEYS, "id", "part", "visiting"]
    return map_groups(
        tiles,
        _TILE_KEYS,
        filter_candidates,
        tiles.select(*output_columns).schema.toDDL(),
    )


def _verify_candidates(
    candidates: DataFrame, points: DataFrame, nearness: CosineSettings
) -> DataFrame:
    """Verify candidates per tile and return each linked point's `links` count and `root_id`."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        rotated = runs.as_matrix(tile["rotated"]).reshape(
            len(tile), -1, nearness.block_axes
        )
        block = tile["block"][0].as_py()
        radius = nearness.radius(rotated.shape[1])
        (vectors, norms), copies = (
            _with_norms(tile["vector"]),
            tile["copies"].to_numpy(),
        )
        link_counts = np.zeros(len(tile), np.int64)
        all_indices = np.arange(len(tile))
        roots = all_indices
        for a, b in _range_join(tile, rotated[:, block], radius):
            for earlier_block in rotated[:, :block].swapaxes(0, 1):
                is_new = (
                    (earlier_block[a].astype(np.int64) - earlier_block[b]) ** 2
                ).sum(axis=1) > radius**2
                a, b = a[is_new], b[is_new]
            unique_a, inverse = np.unique(a, return_inverse=True)
            is_match = (vectors[unique_a] @ vectors.T)[inverse, b] / (
                norms[a] * norms[b]
            ) >= nearness.cosine
            a, b = a[is_match], b[is_match]
            np.add.at(
                link_counts, np.concatenate([a, b]), copies[np.concatenate([b, a])]
            )
            roots = min_reachable_nodes(
                len(tile), np.append(a, all_indices), np.append(b, roots)
            )
        root_ids = tile["first_id"].take(roots)
        columns = [tile["id"], tile["first_id"], root_ids, link_counts]
        return pa.table(columns, names=["id", "first_id", "root_id", "links"]).filter(
            link_counts > 0
        )

    candidate_vectors = candidates.join(
        points.select("id", "first_id", "copies", "vector", "rotated"), "id"
    )
    return map_groups(
        candidate_vectors,
        _TILE_KEYS,
        verify_tile,
        "id long, first_id long, root_id long, links long",
    )


def _range_join(
    tile: pa.Table, axes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for the pairs within `radius` that this tile owns."""
    part = tile["part"].to_numpy()
    replica_mask = tile["visiting"].to_numpy()
    first_part, second_part = (
        tile[name][0].as_py() for name in ("first_part", "second_part")
    )
    # float64 represents these integers and their products exactly.
    axes = axes.astype(np.float64)
    sq_norms = (axes**2).sum(axis=1)
    order = np.argsort(axes[:, -1])
    left = order[part[order] == first_part]
    right = order[part[order] == second_part]
    for start in range(0, len(left), _ROWS_PER_BATCH):
        a = left[start : start + _ROWS_PER_BATCH]
        bounds = axes[a[0], -1] - radius, axes[a[-1], -1] + radius + 1
        b = right[slice(*np.searchsorted(axes[right, -1], bounds))]
        i, j = np.nonzero(
            sq_norms[b] - 2 * axes[a] @ axes[b].T <= radius**2 - sq_norms[a, None]
        )
        a, b = a[i], b[j]
        # Skip pairs replicated along the same axis: they also co-occur in their source cell.
        is_owned = (replica_mask[a] & replica_mask[b] == 0) & (
            (a < b) | (first_part != second_part)
        )
        if is_owned.any():
            yield a[is_owned], b[is_owned]


def _assign_cells(points: pa.Table, nearness: CosineSettings) -> Batches:
    """Assign points with the same dimension and grid depth to grid cells in every block.

    Each point is assigned to its home cell and replicated to cells up to one radius above it.
    `visiting` is a bitmask of the axes along which a cell differs from the point's home cell.
    """
    rotated = runs.as_matrix(points["rotated"]).reshape(
        len(points), -1, nearness.block_axes
    )
    radius = nearness.radius(rotated.shape[1])
    depth = int(_grid_depth(points, nearness)[0])
    boundaries = _cell_boundaries(depth, rotated[0].size, radius, nearness.block_axes)
    for block, axes in enumerate(rotated.swapaxes(0, 1)):
        row, cell, replica_mask = np.arange(len(axes)), *np.zeros(
            (2, len(axes)), np.int64
        )
        for axis, bin_edges in enumerate(boundaries):
            coords = axes[row, axis].astype(np.int64)
            home_bin = np.searchsorted(bin_edges, coords)
            last_bin = np.searchsorted(bin_edges, coords + radius)
            source_idx = runs.owners(last_bin - home_bin + 1)
            bins = runs.ranges(home_bin, last_bin - home_bin + 1)
            row = row[source_idx]
            cell = mix64(cell[source_idx] + bins).view(np.int64)
            replica_mask = 2 * replica_mask[source_idx] + (bins != home_bin[source_idx])
        columns = {
            "group": points["group"].take(row),
            "id": points["id"].take(row),
            "block": np.full(len(row), block, np.int32),
            "cell": cell,
            "visiting": replica_mask,
            "radius": np.full(len(row), radius, np.int32),
            "axes": runs.rows_as_lists(axes[row]),
        }
        yield from pa.table(columns).to_batches()


def _grid_depth(
    points: pa.Table | pa.RecordBatch, nearness: CosineSettings
) -> np.ndarray:
    """Return how many times each point's grid must be bisected to get tile-sized cells.

    Including replicas, each half holds about 60% of the points.
    """
    num_tiles = np.maximum(points["population"].to_numpy() / nearness.tile_rows, 1)
    return np.ceil(np.log(num_tiles) / -np.log(0.6)).astype(np.int64)


@functools.cache
def _cell_boundaries(
    depth: int, length: int, radius: int, axes: int
) -> list[list[float]]:
    """Return quantile boundaries for each axis of a block, spaced roughly `radius` or more apart."""
    distribution = NormalDist(0, _QUANTISATION_SCALE / math.sqrt(length))
    max_bins = max(2, round(3 * distribution.stdev / radius))
    bins_per_axis = (
        min(2 ** len(range(axis, depth, axes)), max_bins) for axis in range(axes)
    )
    return [
        [distribution.inv_cdf(i / n) for i in range(1, n)]
        for n in bins_per_axis
        if n > 1
    ]


@functools.lru_cache(maxsize=8)
def _rotation_matrix(length: int, nearness: CosineSettings) -> np.ndarray:
    """Return a seeded distance-preserving matrix, with its output padded to whole blocks."""
    padded_dim = -(-length // nearness.block_axes) * nearness.block_axes
    gaussian = np.random.default_rng(nearness.seed).standard_normal(
        (padded_dim, length)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(r.diagonal())).T


def _with_norms(vector_column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, after exact power-of-two scaling so squares cannot overflow."""
    vectors = runs.as_matrix(vector_column)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
