"""Read and write Parquet tables stored as `<folder>/<name>.parquet`."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.errors import require
from holdshort.session import run_in_parallel
from holdshort.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_MONTHS = 3


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return files.child(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in `folder`."""
    return files.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single-file or partitioned table, raising if it was only partially written."""
    path = table_path(folder, name)
    is_incomplete = files.exists(spark, files.child(path, "_temporary"))
    require(
        not is_incomplete, f"{path} is half written; run the job that produces it again"
    )
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, folder, name) for name in names]


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
) -> DataFrame:
    """Overwrite a table after verifying the row count of the newly written data.

    The data is written to staging first, so a failure leaves the existing table unchanged.
    """
    spark = df.sparkSession
    with files.staging_folder(spark, folder) as staging:
        write_new_table(df, staging, name, partition_by, expected_rows)
        files.promote_staged_paths(
            spark, staging, folder, files.list_folder(spark, staging)
        )
    return read_back(df, folder, name)


def write_new_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    expected_rows: int | None = None,
) -> int:
    """Write a new table and return its row count, raising if it differs from the expected count.

    If `expected_rows` is omitted, it is observed during the write, avoiding an extra scan of `df`.
    """
    path = table_path(folder, name)
    observation = Observation()
    output_df = (
        df.observe(observation, count("*").alias("rows"))
        if expected_rows is None
        else df
    )
    output_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return _verify_row_count(
        df,
        folder,
        name,
        observation.get["rows"] if expected_rows is None else expected_rows,
    )


def write_months(
    dfs_by_month: Mapping[int | None, Iterable[DataFrame]],
    template_df: DataFrame,
    folder: str,
    name: str,
    expected_rows: int,
) -> DataFrame:
    """Like `write_table`, but write month partitions from per-month DataFrames, a few at a time."""
    spark = template_df.sparkSession

    def write_partition(path: str, month: int | None) -> None:
        partition_path = files.child(
            path, f"month={_NULL_PARTITION if month is None else month}"
        )
        for month_df in dfs_by_month[month]:
            month_df.drop("month").write.parquet(partition_path, mode="append")

    with files.staging_folder(spark, folder) as staging:
        files.make_folder(spark, path := table_path(staging, name))
        run_in_parallel(
            spark,
            [partial(write_partition, path, month) for month in dfs_by_month],
            _MAX_CONCURRENT_MONTHS,
        )
        _verify_row_count(template_df, staging, name, expected_rows)
        files.promote_staged_paths(
            spark, staging, folder, files.list_folder(spark, staging)
        )
    return read_back(template_df, folder, name)


def _verify_row_count(df: DataFrame, folder: str, name: str, expected_rows: int) -> int:
    row_count = read_back(df, folder, name).count()
    require(
        row_count == expected_rows,
        f"table {name} holds {row_count} rows instead of {expected_rows}",
    )
    preserve_empty_table_schema(df, folder, name)
    return row_count


def preserve_empty_table_schema(df: DataFrame, folder: str, name: str) -> None:
    """Write an empty Parquet file if the table has no data files, so readers can infer a schema."""
    if not files.list_folder(df.sparkSession, table_path(folder, name)):
        df.limit(0).write.parquet(table_path(folder, name), mode="append")


def read_back(source_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Read a table using the schema and column order of the DataFrame it was written from."""
    stored_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
        table_path(folder, name)
    )
    return stored_df.selectExpr(*source_df.columns)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
