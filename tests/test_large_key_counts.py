"""Test duplicate flight detection on tables that need more than one task per core."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from holdshort.catalog import named_queries
from holdshort.operators import duplicates, ordering
from tests.building import with_flight_numbers, write_tables
from tests.comparing import assert_rows_equal, collect_rows

TASK_ROWS = 40


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Provide a function that lowers size thresholds to force the large-table code path.

    It returns a list that records the largest partition size of each key count.
    """
    max_partition_sizes = []

    def spy_dealt_by(*args):
        partitioned_df = ordering.dealt_by(*args)
        max_partition_sizes.append(
            partitioned_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return partitioned_df

    def lower_thresholds():
        monkeypatch.setattr(ordering, "TASK_ROWS", TASK_ROWS)
        monkeypatch.setattr(duplicates, "_SAMPLED_ROWS", 100)
        monkeypatch.setattr(duplicates, "dealt_by", spy_dealt_by)
        return max_partition_sizes

    return lower_thresholds


@pytest.fixture(scope="module")
def repeated_dir(spark, tmp_path_factory):
    """Write synthetic flights with some conflicting duplicates and one heavily duplicated key."""
    flights = with_flight_numbers(
        [
            {
                "tail_number": f"N{n % 50}",
                "scheduled_departure": 900 + n % 60,
                "arrival_delay": n,
            }
            for n in range(400 + TASK_ROWS * spark.sparkContext.defaultParallelism)
        ]
    )
    duplicate_rows = [flight | {"arrival_delay": -1} for flight in flights[:30]] + [
        {"airline": None}
    ] * 200
    return write_tables(
        tmp_path_factory.mktemp("repeated"), flights=flights + duplicate_rows
    )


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
def test_counting_keys_in_bounded_partitions_preserves_results(
    spark, repeated_dir, shrink_tasks, name
):
    query = named_queries()[name]
    expected = collect_rows(query(spark, repeated_dir))
    max_partition_sizes = shrink_tasks()
    assert_rows_equal(query(spark, repeated_dir), expected)
    assert (
        expected
        and len(max_partition_sizes) == 1
        and max_partition_sizes[0] < 2 * TASK_ROWS
    )
