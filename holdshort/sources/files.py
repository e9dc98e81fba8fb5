"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from holdshort.errors import require

# Hidden directory where `promote_staged_paths` backs up the paths it replaces.
BACKUP_DIR = "_replaced"


def child(folder: str, *names: str) -> str:
    """Join path segments onto `folder`; unlike `pathlib`, this preserves URI schemes."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, normalised_path = _get_fs_and_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return normalised_path.toUri().toASCIIString()


def require_distinct_paths(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise if both paths resolve to the same directory, as the job would overwrite its input."""
    qualified_paths = {qualify_path(spark, path) for path in (input_dir, output_dir)}
    require(
        len(qualified_paths) == 2,
        f"{output_dir} is the input folder; choose another for the output",
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, except those hidden to Spark, or `[]` if `folder` is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a path with a single rename, overwriting any existing file at the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
        return
    jvm = spark._jvm
    rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(source_path, target_path, rename_options)


def promote_staged_paths(
    spark: SparkSession, staging: str, folder: str, entries: Iterable[str]
) -> None:
    """Replace each entry in `folder` with its staged version, or remove it if none is staged.

    Previous versions are moved under `BACKUP_DIR` for the caller to restore or delete. If a rename
    fails, the earlier renames are rolled back.
    """
    backup_dir = child(folder, BACKUP_DIR, generate_version_name())
    with ExitStack() as rollback:
        for entry in entries:
            for source_dir, target_dir in ((folder, backup_dir), (staging, folder)):
                source, target = child(source_dir, entry), child(target_dir, entry)
                if exists(spark, source):
                    make_folder(spark, target.rpartition("/")[0])
                    move(spark, source, target)
                    rollback.callback(move, spark, target, source)
        rollback.pop_all()


def generate_version_name() -> str:
    """Return a UTC timestamp for use as a directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically, so readers never see partial content."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path, then rename it to `path`."""
    folder, _, name = str(path).rpartition("/")
    temp_path = child(folder or ".", f"_{name}.{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    move(spark, temp_path, path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under `parent` and delete it when the block exits."""
    folder = child(parent, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def create_run_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory under `parent` that is deleted when the application exits."""
    folder = child(parent, f"holdshort-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
