"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from holdshort.analytics import queries as analytics
from holdshort.curation.columns import standardise
from holdshort.curation.flights import Curation, deduplicate
from holdshort.operators import duplicates
from holdshort.operators.duplicates import first_per_key
from holdshort.operators.nearest import find_nearest_site
from holdshort.schema import SOURCE_KEY
from holdshort.session import session_setting
from holdshort.sources.tables import read_table, read_tables, write_table
from holdshort.weather import queries as weather
from holdshort.weather.joins import with_weather
from tests.building import codes, with_flight_numbers, table
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record the number of flights sorted by each deduplication call."""
    counts = []

    def first_per_key_spy(df, key):
        counts.append(df.count())
        return first_per_key(df, key)

    monkeypatch.setattr("holdshort.curation.flights.first_per_key", first_per_key_spy)
    return counts


@pytest.mark.parametrize("mart", [analytics.airline_metrics, analytics.airport_metrics])
def test_mart_scans_flights_once(spark, small_dir, plan_of, mart):
    plan = plan_of(mart(spark, small_dir))
    assert (
        len(re.findall(r"Location: .*flights\.parquet", plan)) == 1
        and "Subquery" not in plan
    )


def test_null_flight_times_do_not_skew_weather_join(spark, small_dir):
    null_time_df = standardise(
        table(spark, "flights", with_flight_numbers([{"day": 32}] * 400))
    )
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = with_weather(
            null_time_df, weather.airport_hourly_weather(spark, small_dir)
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_date_range_filter_prunes_month_partitions(spark, small_dir, tmp_path, plan_of):
    write_table(read_table(spark, small_dir, "flights"), tmp_path, "flights", ["month"])
    plan = plan_of(analytics.filtered_airline_kpis(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*month#\d+ >= 4.*month#\d+ <= 8", plan)


def test_report_parsing_pushes_down_filter_without_shuffle_or_python_udf(
    spark, small_dir, plan_of
):
    plan = plan_of(weather.observations_parse(spark, small_dir))
    assert "EqualTo(report_type,FM-15)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_first_per_key_partially_deduplicates_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        first_per_key(read_table(spark, small_dir, "flights"), SOURCE_KEY), "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("hashes, contested", [(2, 4), (1, 53)])
def test_deduplicate_sorts_only_duplicates_unless_broadcast_limit_is_exceeded(
    spark, monkeypatch, sorted_rows, hashes, contested
):
    monkeypatch.setattr(duplicates, "BROADCAST_HASHES", hashes)
    duplicate_rows = [
        {"flight_number": 1, "tail_number": "N0"},
        {"airline": None},
        {"airline": None},
    ]
    raw_df = table(spark, "flights", with_flight_numbers([{}] * 50) + duplicate_rows)
    deduplicated_df = deduplicate(raw_df)
    assert deduplicated_df.dtypes == raw_df.dtypes and sorted_rows == [contested]
    assert_rows_equal(deduplicated_df, collect_rows(first_per_key(raw_df, SOURCE_KEY)))


def test_curation_sorts_only_duplicate_and_invalid_flights(spark, sorted_rows):
    raw_df = table(
        spark,
        "flights",
        with_flight_numbers([{}] * 50 + [{"day": 32}]) + [{"flight_number": 1}],
    )
    lookups = table(spark, "airlines", codes("AA")), table(
        spark, "airports", codes("AAA", "BBB")
    )
    curation = Curation(raw_df, *lookups)
    assert (curation.flights.count(), curation.quarantine().count(), sorted_rows) == (
        50,
        1,
        [3],
    )


def test_nearest_site_uses_equi_joins(spark, small_dir, plan_of):
    sites_df = read_table(spark, small_dir, "airports").selectExpr(
        "iata_code", "latitude AS lat", "longitude AS lon"
    )
    plan = plan_of(
        find_nearest_site(sites_df.drop("iata_code"), sites_df, ["iata_code"])
    )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_curation_codegen_stays_below_jit_method_size_limit(spark, small_dir, plan_of):
    curation = Curation(
        *read_tables(spark, small_dir, "flights", "airlines", "airports")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(curation.flights, "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < 8000
