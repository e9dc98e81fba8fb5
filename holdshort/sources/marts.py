"""Data mart storage: each aggregated table is a single Parquet file, replaced atomically."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdshort.session import run_in_parallel
from holdshort.sources import files
from holdshort.sources.tables import read_table, table_path

_KEY_POSITION = "key_position"


def with_key_metadata(df: DataFrame, *key_columns: str) -> DataFrame:
    """Tag the primary key columns in the schema metadata, which is persisted with the file."""
    for position, column in enumerate(key_columns):
        df = df.withMetadata(column, {_KEY_POSITION: position})
    return df


def get_key_columns(df: DataFrame) -> list[str]:
    """Return the columns tagged by `with_key_metadata`, in key order."""
    key_fields = [field for field in df.schema if _KEY_POSITION in field.metadata]
    return [
        field.name
        for field in sorted(key_fields, key=lambda f: f.metadata[_KEY_POSITION])
    ]


class MartStore:
    """A directory of marts. Use it only for aggregates, since a single task writes each file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def names(self) -> list[str]:
        """List the names of all stored marts."""
        entries = files.list_folder(self.spark, self.folder)
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def read(self, name: str) -> DataFrame:
        """Read a mart by name."""
        return read_table(self.spark, self.folder, name)

    def replace(
        self,
        marts: Mapping[str, DataFrame],
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Stage the marts, validate them with `check`, then promote them and read them back.

        A failed write or check leaves the existing marts unchanged. A new mart may be derived from
        the one it replaces.
        """
        with files.staging_folder(self.spark, self.folder) as staging:
            staging_dirs = {name: files.child(staging, name) for name in marts}
            jobs = [
                partial(_write_one_file, marts[name], staging_dirs[name])
                for name in marts
            ]
            part_files = dict(
                zip(marts, run_in_parallel(self.spark, jobs), strict=True)
            )
            if check:
                check(
                    {
                        name: self._reread(marts[name], part_files[name])
                        for name in marts
                    }
                )
            for name, part_file in part_files.items():
                files.move(self.spark, part_file, table_path(self.folder, name))
        return {
            name: self._reread(marts[name], table_path(self.folder, name))
            for name in marts
        }

    def write_report(self, name: str, report: Mapping | Sequence) -> None:
        """Write a job report to `<name>.json` in the mart directory."""
        files.write_json(self.spark, files.child(self.folder, f"{name}.json"), report)

    def read_report(self, name: str) -> Mapping | Sequence:
        """Read a report saved by `write_report`."""
        return files.read_json(self.spark, files.child(self.folder, f"{name}.json"))

    def _reread(self, source_df: DataFrame, path: str) -> DataFrame:
        return self.spark.read.schema(source_df.schema).parquet(path)


def _write_one_file(df: DataFrame, folder: str) -> str:
    # Unlike coalesce, repartition preserves the parallelism of the upstream aggregation.
    df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(folder)
    (part_file,) = files.list_folder(df.sparkSession, folder)
    return files.child(folder, part_file)
