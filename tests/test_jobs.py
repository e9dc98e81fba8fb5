"""End-to-end CLI tests for the batch pipeline, from source CSV files to dashboard tables."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from holdshort.analytics.airports import cluster_map
from holdshort.cli import main
from holdshort.ml import features
from holdshort.plans import marts
from holdshort.plans.ingest import SOURCE_TABLES, ingest
from holdshort.plans.refresh import refresh
from holdshort.sources.tables import read_table
from tests.building import make_arrow_table, codes, make_leg
from tests.comparing import assert_rows_equal, collect_rows


def deliver(output_dir: Path, tables: dict) -> str:
    """Write tables in the upstream source format: one CSV file each, with an uppercase header."""
    for name, table in tables.items():
        uppercase_columns = [column.upper() for column in table.column_names]
        pyarrow.csv.write_csv(
            table.rename_columns(uppercase_columns), output_dir / f"{name}.csv"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def source_dir(medium_dir, tmp_path_factory):
    tables = {
        name: pq.read_table(Path(medium_dir, f"{name}.parquet"))
        for name in SOURCE_TABLES
    }
    return deliver(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="module")
def lake(spark, source_dir, medium_dir, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    assert (
        main(["refresh", source_dir, str(lake_dir), "--weather-dir", medium_dir]) == 0
    )
    return lake_dir


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_raw_layer_matches_source(spark, lake, medium_dir, name):
    source_df = read_table(spark, medium_dir, name)
    raw_df = read_table(spark, lake / "raw", name).select(source_df.columns)
    assert raw_df.dtypes == source_df.dtypes
    assert_rows_equal(raw_df, collect_rows(source_df))


def test_failed_airport_code_recovery_writes_only_raw_layer(spark, tmp_path):
    flights = [
        make_leg("AAA", "BBB"),
        make_leg("10001", "10002", month=10, distance=900),
    ]
    rows_by_table = {
        "flights": flights,
        "airlines": codes("AA"),
        "airports": codes("AAA", "BBB"),
    }
    csv_dir = deliver(
        tmp_path,
        {name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()},
    )
    assert main(["refresh", csv_dir, str(tmp_path / "lake")]) == 1
    assert [layer.name for layer in (tmp_path / "lake").iterdir()] == ["raw"]
