"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if necessary.

    Local sessions fall back to a temporary directory. On a cluster that directory would be
    local to each node, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or files.create_run_folder(spark, tempfile.gettempdir())
        )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the application exits."""
    run_dir = _get_run_folder(spark, get_shared_folder(spark))
    return files.child(run_dir, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a DataFrame once, write it to the shared directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so a later join can
    broadcast a small result without first shuffling the other side.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    df.write.parquet(scratch_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(scratch_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame; unlike `materialize`, this preserves partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@functools.cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    return files.create_run_folder(spark, shared)
