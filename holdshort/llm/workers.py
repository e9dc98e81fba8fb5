"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from holdshort.llm.groups import shuffle_partitions
from holdshort.sources import files
from holdshort.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input, so cap the text processed at once.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split an array into slices of whole texts, each at most `limit` bytes plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. Nulls are passed as empty strings."""
    _prepare_session(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = text_slices(texts, slice_bytes)
        results = pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in chunks]
        )
        release_memory()
        return results

    column = col(text) if isinstance(text, str) else text
    # Mark the UDF nondeterministic, or Spark re-evaluates it in every filter on its result.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        column.cast("string")
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow record batches of each partition."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size.

    Repartitions explicitly to prevent coalescing, since a small group can still be expensive.
    """
    _prepare_session(df.sparkSession)
    repartitioned_df = df.repartition(shuffle_partitions(df), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def release_memory() -> None:
    """Return freed memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        _ship_library(spark)
        _contexts_with_library.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    package = resources.files("holdshort")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(package, package.name):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
