"""Tests that compare the distributed operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from holdshort.operators import ordering, profiling
from holdshort.operators.duplicates import first_per_key, repeated_keys
from holdshort.operators.nearest import find_nearest_site
from holdshort.operators.reshape import diff_rows
from holdshort.operators.sampling import sample_rows
from holdshort.operators.sequences import Sequences
from holdshort.session import session_setting
from holdshort.sources.tables import create_small_dataframe, write_table
from tests.comparing import assert_rows_equal, collect_rows

SIGHTINGS_SCHEMA = "code string, trait int, sightings bigint"


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that tests exercise partition boundaries."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_first_per_key_keeps_first_row_intact(spark):
    rows = [("a", None, 1), ("a", 2, 9), ("a", 2, None), ("a", 3, 0), ("A", 5, 5)]
    rows += [(None, 1, 1), (None, 0, 2), *[("hot", 7, 7)] * 300]
    df = create_small_dataframe(spark, rows, "key string, x int, y int").repartition(5)

    expected = [("a", 2, 9), ("A", 5, 5), (None, 0, 2), ("hot", 7, 7)]
    assert_rows_equal(first_per_key(df, ["key"]), expected)
    assert_rows_equal(
        repeated_keys(df, ["key"]), [("a", 4, 4), (None, 2, 2), ("hot", 300, 1)]
    )


def test_first_per_key_handles_skewed_key(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "0L AS key", "nullif(id % 7, 0) AS version"
    )
    df = skewed_df.union(spark.range(1, 3).select("id", "id"))
    assert_rows_equal(first_per_key(df, ["key"]), [(0, 1), (1, 1), (2, 2)])


def make_sightings(prefix, count, rng):
    """Generate sightings with few traits and volumes, so many pairs tie or have no overlap."""
    return [
        (f"{prefix}{code}", trait, rng.randint(1, 3))
        for code in range(count)
        for trait in rng.sample(range(40), rng.randint(1, 3))
    ]


def brute_force_ranked_pairs(left, right, periods):
    def build_fingerprints(rows):
        traits, volumes = defaultdict(set), Counter()
        for code, trait, count in rows:
            traits[code].add(trait)
            volumes[code] += count
        return [(code, traits[code], volumes[code]) for code in traits]

    pairs = []
    for left_code, left_traits, left_volume in build_fingerprints(left):
        for right_code, right_traits, right_volume in build_fingerprints(right):
            containment = len(left_traits & right_traits) / len(left_traits)
            smaller, larger = sorted([left_volume, right_volume / periods])
            pairs.append(
                (left_code, right_code, 0.6 * containment + 0.4 * smaller / larger)
            )
    return sorted(pairs, key=lambda pair: (-round(pair[2], 9), pair[0], pair[1]))


def haversine_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("scattered", [0, 300])
def test_nearest_site_matches_brute_force(spark, scattered):
    rng = random.Random(scattered)

    def random_point():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    sites = [(10.0, 179.99)] * 3 + [random_point() for _ in range(scattered)]
    sites += [(rng.gauss(40, 0.01), rng.gauss(-80, 0.01)) for _ in range(scattered)]
    points = [(10.0, -179.99), (90.0, 0.0), (-10.0, 0.5), (40.0, -80.0), (40.0, -80.0)]
    points += [random_point() for _ in range(60)]
    expected = [
        (
            point_id,
            *min(
                (haversine_km(point, site), site_id)
                for site_id, site in enumerate(sites)
            ),
        )
        for point_id, point in enumerate(points)
    ]

    def make_points_df(positions, id_column):
        rows = [(index, *position) for index, position in enumerate(positions)]
        return create_small_dataframe(
            spark, rows, f"{id_column} int, lat double, lon double"
        )

    nearest_df = find_nearest_site(
        make_points_df(points, "point"), make_points_df(sites, "id"), ["id"]
    )
    assert_rows_equal(nearest_df.select("point", "distance_km", "id"), expected)


def test_ranks_are_global_across_partitions(spark, many_slices):
    rng = random.Random(1)
    values = [rng.choice([None, 7, 7, rng.randint(0, 60)]) for _ in range(400)]
    non_null = [value for value in values if value is not None]
    expected = [
        (
            (row_id, value, None, None)
            if value is None
            else (
                row_id,
                value,
                1 + sum(v < value for v in non_null),
                1 + sum(v > value for v in non_null),
            )
        )
        for row_id, value in enumerate(values)
    ]
    df = create_small_dataframe(spark, enumerate(values), "id int, value int")
    assert_rows_equal(ordering.with_ranks(df, col("value"), "up", "down"), expected)


def test_median_is_the_lower_middle_value(spark):
    groups = {
        "even": [10, 1, 3, 2],
        "odd": [-4, 9, 0],
        "tied": [5, 5, 5, 8],
        "one": [7],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    histograms = (
        create_small_dataframe(spark, rows, "key string, x int")
        .groupBy("key", "x")
        .count()
    )
    medians = histograms.groupBy("key").agg(
        expr(ordering.histogram_median_sql("x", "count"))
    )
    assert_rows_equal(
        medians, [(group, statistics.median_low(xs)) for group, xs in groups.items()]
    )


@pytest.mark.parametrize("crowded_rows", [50, 100_000], ids=["sliced", "whole"])
def test_sequence_results_match_with_and_without_skew_handling(
    spark, many_slices, crowded_rows
):
    lengths = {"crowded": 200, "short": 3}
    rows = [(key, 2 * n) for key, length in lengths.items() for n in range(length)]
    df = create_small_dataframe(
        spark, [*rows, (None, 1), (None, 2)], "key string, step int"
    )
    sequences = Sequences(["key"], ["step"]).sized_on(df, crowded_rows)
    assert (sequences.crowded is not None) == (crowded_rows == 50)

    expected = [
        (key, 2 * n, n + 1, 2 * n - 2 if n else None, n * (n + 1))
        for key, length in lengths.items()
        for n in range(length)
    ]
    result_df = sequences.walk(df, "place", {"before": "step"}, {"total": "step"})
    assert_rows_equal(
        result_df, [*expected, (None, 1, None, None, None), (None, 2, None, None, None)]
    )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_file_layout(
    spark, tmp_path
):
    df = write_table(spark.range(20_000).selectExpr("id % 2 AS kind"), tmp_path, "rows")
    sample = collect_rows(sample_rows(df, 0.1, seed=42))
    assert all(abs(count - 1000) < 130 for count in Counter(sample).values())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        assert_rows_equal(sample_rows(df, 0.1, seed=42), sample)
    rewritten_df = write_table(df.repartition(3), tmp_path, "again")
    assert_rows_equal(sample_rows(rewritten_df, 0.1, seed=42), sample)


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(60_000).selectExpr(
        "id % 2 AS month", "nullif(id % 50000, 1) AS value"
    )

    def estimate_counts(input_df):
        result = profiling.estimate_distinct_counts(
            input_df, "month", {"distinct": ["value"]}
        )
        return dict(result.select("period", "distinct").collect())

    assert estimate_counts(df) == pytest.approx(
        {"0": 25_000, "1": 24_999, "all": 49_999}, rel=0.03
    )
    assert estimate_counts(df.union(df).repartition(1)) == estimate_counts(df)
    assert estimate_counts(df.limit(0)) == {"all": 0}


def test_diff_rows_handles_duplicates_and_nulls(spark):
    left_df = create_small_dataframe(spark, [(1,), (1,), (None,)], "x int")
    right_df = create_small_dataframe(spark, [(1,), (2,), (None,)], "x int")
    assert_rows_equal(diff_rows(left_df, right_df), [(1, 1), (2, -1)])
