"""Tests for file round trips and recovery from failed writes."""

import json
from itertools import product

import pytest
from pyspark.errors import PySparkException

from holdshort.errors import ValidationError
from holdshort.session import session_setting
from holdshort.sources import drifting_csv, files, scratch
from holdshort.sources.marts import MartStore
from holdshort.sources.tables import read_table, write_table
from tests.comparing import assert_rows_equal

# Synthetic strings that cover CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    " padded ",
    "back\\slash",
    "Zoë",
    "007",
    "",
    "#1",
    "null",
    None,
]


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    # Synthetic files with missing fields, extra fields, blank lines and duplicate lines.
    (tmp_path / "a.csv").write_text('X,"Y",Y\n1,"a,""b""",no\n\n2\n2\n3,"",no,more\n')
    (tmp_path / "b.csv").write_text("OTHER,Y\n" + "-, c \n" * 200)
    (tmp_path / "header_only.csv").write_text("X,Y\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        lines = drifting_csv.read_lines(spark, tmp_path)
        parsed_df = drifting_csv.parse_lines_by_header(
            lines, {"X": "x", "Y": "y"}
        ).drop("file_name")
        first_file_rows = [("1", 'a,"b"'), ("2", None), ("2", None), ("3", None)]
        assert_rows_equal(parsed_df, first_file_rows + [(None, " c ")] * 200)


def test_failed_write_or_row_count_check_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(1), tmp_path, "rows")
    with pytest.raises(ValidationError, match="holds 3 rows instead of 4"):
        write_table(spark.range(3), tmp_path, "rows", expected_rows=4)
    with pytest.raises(PySparkException):
        write_table(spark.range(5).selectExpr("1 DIV id AS id"), tmp_path, "rows")
    assert_rows_equal(read_table(spark, tmp_path, "rows"), [(0,)])


def test_partially_failed_promotion_is_rolled_back(spark, tmp_path, monkeypatch):
    def move_all_but_new_b(session, source, target, move=files.move):
        if source.endswith("new/b"):
            raise OSError("no space left")
        move(session, source, target)

    for version, name in product(("old", "new"), "ab"):
        files.write_json(spark, f"{tmp_path}/{version}/{name}", version)
    monkeypatch.setattr(files, "move", move_all_but_new_b)
    with pytest.raises(OSError, match="no space left"):
        files.promote_staged_paths(spark, f"{tmp_path}/new", f"{tmp_path}/old", "ab")
    assert [files.read_json(spark, f"{tmp_path}/old/{name}") for name in "ab"] == [
        "old",
        "old",
    ]


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    months = spark.range(3).selectExpr("id", "int(id) AS month")
    write_table(months, tmp_path, "rows", ["month"])
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        write_table(months.limit(0), tmp_path, "rows", ["month"])
    assert read_table(spark, tmp_path, "rows").count() == 0


def test_read_rejects_partially_written_table(spark, tmp_path):
    write_table(spark.range(3), tmp_path, "rows")
    (tmp_path / "rows.parquet" / "_temporary").mkdir()
    with pytest.raises(ValidationError, match="half written"):
        read_table(spark, tmp_path, "rows")


def test_mart_can_be_rebuilt_from_itself(spark, tmp_path):
    store = MartStore(spark, tmp_path)
    store.replace({"counts": spark.range(3)})
    store.replace({"counts": store.read("counts").selectExpr("id + 10 AS id")})
    assert_rows_equal(store.read("counts"), [(10,), (11,), (12,)])
    assert store.names() == ["counts"] and (tmp_path / "counts.parquet").is_file()


def test_failed_write_or_validation_preserves_existing_mart(spark, tmp_path):
    def fail_validation(_marts):
        raise ValidationError("no")

    store = MartStore(spark, tmp_path)
    store.replace({"counts": spark.range(1)})
    with pytest.raises(ValidationError):
        store.replace({"counts": spark.range(5)}, check=fail_validation)
    with pytest.raises(PySparkException):
        store.replace({"counts": spark.range(5).selectExpr("1 DIV id AS id")})
    assert_rows_equal(store.read("counts"), [(0,)])
    assert not list(tmp_path.glob("_staging*"))


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    shared_dir = scratch.get_shared_folder(spark).removeprefix("file:")
    materialized_df = scratch.materialize(spark.range(3), "example")
    assert materialized_df.count() == 3 and all(
        shared_dir in path for path in materialized_df.inputFiles()
    )
