"""Snapshot tables with idempotent micro-batch updates."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshort.errors import require
from holdshort.sources import files
from holdshort.sources.tables import create_small_dataframe

# Tables without history rotate through this many directories so readers have time to finish.
_SNAPSHOT_SLOTS = 8


class SnapshotTable:
    """A table that writes a new snapshot per batch and commits it by updating a pointer file.

    The pointer also records the batch ID, so a committed batch replayed after a crash is skipped,
    and an interrupted batch is recomputed from the previous snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        keep_history: bool = False,
    ):
        self.spark = spark
        self.folder = str(table_dir)
        self.schema = schema
        self.keep_history = keep_history
        self._pointer = files.child(self.folder, "_current.json")

    def update(
        self,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame],
        delivery: int | None = None,
    ) -> bool:
        """Commit `transform(current snapshot)` for this batch; return False if already committed.

        A batch may have several commits, one per `delivery` in ascending order. If a delivery
        continues into the next batch, the history keeps only its later snapshot.
        """
        pointer = self._current()
        if pointer and (batch_id, delivery or 0) <= (
            pointer["batch_id"],
            pointer["delivery"] or 0,
        ):
            require(
                batch_id == pointer["batch_id"],
                f"{self.folder} is ahead of the stream; they belong to different checkpoints",
            )
            return False
        version, outdated_versions = (
            (pointer["version"] + 1, pointer["outdated"]) if pointer else (0, [])
        )
        if self.keep_history and delivery is not None and delivery == self.delivery():
            outdated_versions.append(version - 1)
        transform(self._basis(pointer)).write.parquet(
            self._path(version), mode="overwrite"
        )
        new_pointer = {
            "batch_id": batch_id,
            "delivery": delivery,
            "version": version,
            "outdated": outdated_versions,
            "at": datetime.now(UTC).isoformat(),
        }
        files.write_json(self.spark, self._pointer, new_pointer)
        return True

    def delivery(self) -> int | None:
        """Return the last committed delivery number, or None if none was recorded."""
        pointer = self._current()
        return pointer and pointer["delivery"]

    def updated_at(self) -> datetime | None:
        """Return the last commit time, which lets a dashboard check feed freshness."""
        pointer = self._current()
        return datetime.fromisoformat(pointer["at"]) if pointer else None

    def latest(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame before the first commit."""
        return self._read(self._current())

    def history(self) -> DataFrame:
        """Return the rows of all committed snapshots, excluding superseded versions."""
        require(self.keep_history, f"{self.folder} keeps no history")
        pointer = self._current()
        if not pointer:
            return self._read(None)
        snapshots = self.spark.read.schema(f"{self.schema}, version bigint").parquet(
            self.folder
        )
        committed = snapshots.filter(col("version") <= pointer["version"])
        return committed.filter(~col("version").isin(pointer["outdated"])).drop(
            "version"
        )

    def _basis(self, pointer: dict | None) -> DataFrame:
        return self._read(pointer)

    def _current(self) -> dict | None:
        if not files.exists(self.spark, self._pointer):
            return None
        return {"delivery": None, "outdated": []} | files.read_json(
            self.spark, self._pointer
        )

    def _read(self, pointer: dict | None) -> DataFrame:
        if not pointer:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._path(pointer["version"])
        )

    def _path(self, version: int) -> str:
        dir_name = (
            f"version={version}"
            if self.keep_history
            else f"slot={version % _SNAPSHOT_SLOTS}"
        )
        return files.child(self.folder, dir_name)


class PartialSums(SnapshotTable):
    """Additive counts stored as partial sums instead of a full snapshot per batch.

    Partial sums are compacted like carries in a binary counter, so each covers a power-of-two
    number of batches. After n batches, `latest` reads O(log n) partial sums and each count has been
    rewritten O(log n) times. The transform passed to `update` receives the sums it must merge.
    """

    def _basis(self, pointer: dict | None) -> DataFrame:
        batch_count = pointer["version"] + 1 if pointer else 0
        return self._sums(batch_count, digits=batch_count & ~(batch_count + 1))

    def _read(self, pointer: dict | None) -> DataFrame:
        batch_count = pointer["version"] + 1 if pointer else 0
        return self._sums(batch_count, digits=batch_count)

    def _sums(self, batch_count: int, digits: int) -> DataFrame:
        levels = [level for level in range(digits.bit_length()) if digits >> level & 1]
        paths = [self._path((batch_count >> level << level) - 1) for level in levels]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else super()._read(None)
        )

    def _path(self, version: int) -> str:
        span = (version + 1) & ~version
        return files.child(
            self.folder, f"span-{span}-slot-{version // (2 * span) % _SNAPSHOT_SLOTS}"
        )
