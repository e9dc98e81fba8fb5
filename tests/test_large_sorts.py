"""Test sorting when duplicate flights or aircraft rotations exceed the per-task row limit."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from holdshort.catalog import named_queries
from holdshort.curation import flights
from holdshort.operators import duplicates, ordering
from holdshort.rotation import propagation
from holdshort.rotation.legs import Rotations
from holdshort.schema import SOURCE_KEY
from holdshort.sources.tables import read_table
from tests.building import codes, with_flight_numbers, write_tables
from tests.comparing import assert_rows_equal, collect_rows

TASK_ROWS = 100


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(params=[1000, 10], ids=["listed", "too_many_to_list"])
def shrink_sorts(request, monkeypatch):
    """Provide a function that lowers size thresholds to force the large-table code path.

    It returns a list that records the largest partition size of each sort.
    """
    max_partition_sizes = []

    def spy_first_per_key(df, key):
        max_partition_sizes.append(max_partition_rows(df))
        return original_first_per_key(df, key)

    def lower_thresholds():
        monkeypatch.setattr(ordering, "TASK_ROWS", TASK_ROWS)
        monkeypatch.setattr(duplicates, "BROADCAST_HASHES", request.param)
        monkeypatch.setattr(duplicates, "_SAMPLED_ROWS", 300)
        monkeypatch.setattr(duplicates, "_PART_COPIES", 20)
        for module in (flights, duplicates):
            monkeypatch.setattr(module, "first_per_key", spy_first_per_key)
        return max_partition_sizes

    original_first_per_key = duplicates.first_per_key
    return lower_thresholds


@pytest.fixture(scope="module")
def resent_dir(tmp_path_factory):
    """Write synthetic flights to one file, with half of them duplicated and two hot keys."""
    original_rows = with_flight_numbers(
        {
            "tail_number": f"N{n % 100}",
            "scheduled_departure": 600 + n // 100 * 200,
            "scheduled_arrival": 700 + n // 100 * 200 + n % 60,
            "arrival_delay": n,
        }
        for n in range(600)
    )
    duplicate_rows = [flight | {"arrival_delay": 300} for flight in original_rows[::2]]
    hot_key_rows = [original_rows[1] | {"arrival_delay": n - 40} for n in range(300)]
    return write_tables(
        tmp_path_factory.mktemp("resent"),
        flights=original_rows
        + duplicate_rows
        + hot_key_rows
        + [{"airline": None}] * 300,
        airlines=codes("AA"),
        airports=codes("AAA", "BBB"),
    )


def test_bounded_sorts_keep_first_row_per_flight(spark, resent_dir, shrink_sorts):
    raw_df = read_table(spark, resent_dir, "flights")
    expected = collect_rows(duplicates.first_per_key(raw_df, SOURCE_KEY))
    max_partition_sizes = shrink_sorts()
    assert_rows_equal(flights.deduplicate(raw_df), expected)
    assert len(expected) == 601 and max(max_partition_sizes) < 2 * TASK_ROWS


def test_curation_sorts_duplicates_in_bounded_partitions(
    spark, resent_dir, shrink_sorts
):
    baseline = flights.read_curation(spark, resent_dir)
    valid_rows = collect_rows(baseline.flights)
    quarantined_rows = collect_rows(baseline.quarantine())
    max_partition_sizes = shrink_sorts()
    partitioned = flights.read_curation(spark, resent_dir)
    assert_rows_equal(partitioned.flights, valid_rows)
    assert_rows_equal(partitioned.quarantine(), quarantined_rows)
    assert (len(valid_rows), len(quarantined_rows)) == (600, 1) and max(
        max_partition_sizes
    ) < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "stratified_split",
        "rotation_summary",
        "propagation_by_inbound",
        "propagation_by_leg",
        "propagation_by_turnaround",
    ],
)
def test_sorting_duplicates_in_bounded_partitions_preserves_results(
    spark, resent_dir, shrink_sorts, name
):
    query = named_queries()[name]
    expected = collect_rows(query(spark, resent_dir))
    max_partition_sizes = shrink_sorts()
    assert_rows_equal(query(spark, resent_dir), expected)
    assert expected and max(max_partition_sizes) < 2 * TASK_ROWS


@pytest.fixture(scope="module")
def long_rotation(spark, tmp_path_factory):
    """Return one day of synthetic flights that all share a placeholder tail number."""
    legs = with_flight_numbers(
        {
            "tail_number": "UNKNOWN",
            "scheduled_departure": n % 23 * 100 + n % 60,
            "scheduled_arrival": n % 19 * 100,
            "arrival_delay": n % 29,
        }
        for n in range(TASK_ROWS * (spark.sparkContext.defaultParallelism + 8))
    )
    return read_table(
        spark, write_tables(tmp_path_factory.mktemp("long"), flights=legs), "flights"
    )


@pytest.mark.parametrize(
    "report",
    [
        propagation.summary,
        propagation.by_inbound_delay,
        propagation.by_leg,
        propagation.by_turnaround,
    ],
)
def test_sorting_long_rotation_in_bounded_partitions_preserves_results(
    monkeypatch, long_rotation, report
):
    expected = collect_rows(report(Rotations.of_raw(long_rotation).with_inbound()))
    monkeypatch.setattr(ordering, "TASK_ROWS", TASK_ROWS)
    legs_df = Rotations.of_raw(long_rotation, crowded_rows=TASK_ROWS).with_inbound()
    assert_rows_equal(report(legs_df), expected)
    assert (
        expected
        and max_partition_rows(legs_df.filter("leg_number > 0")) < 2 * TASK_ROWS
    )
