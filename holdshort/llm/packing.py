"""Best-fit packing of documents into training sequences, planned from a length histogram.

Chunks of equal length are interchangeable, so best-fit decreasing needs only their counts. The plan
is a run-length encoded list of slots whose size depends on the sequence length, not the corpus
size. Each chunk is then joined to its slot on its length and its rank among chunks of that length.
"""

import bisect
import zlib
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from holdshort.errors import require
from holdshort.llm import runs, tokens
from holdshort.llm.groups import shuffle_partitions, with_running_total
from holdshort.llm.workers import Batches, map_batches, text_slices
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import create_small_dataframe

# Slot runs are exploded in batches of this size to spread long runs across tasks.
_SLOTS_PER_PART = 256


class SlotRun(NamedTuple):
    """A run of slots for equal-length chunks, with `per_sequence` in each consecutive sequence.

    Slots are assigned by rank starting at `first_rank`, and begin at `first_offset` in a sequence.
    """

    length: int
    first_rank: int
    slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def cut_pieces(
    docs_df: DataFrame,
    encoder: tokens.Encoder,
    capacity: int,
    id_type: DTypeLike = tokens.ID_TYPE,
) -> DataFrame:
    """Tokenize each `text` and split it into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, `ids` (serialized as `id_type`) and `ids_crc32` (their checksum as `tokens.ID_TYPE`).
    Raises if a token ID overflows `id_type`. Null or empty text yields one chunk containing the
    end-of-document token. Every row is treated as a document, even with a null or duplicate
    `doc_id`. Other columns are dropped.
    """

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_slices(batch["text"], tokens.SLICE_BYTES):
                ids, doc_lengths = encoder.encode(batch["text"][row_slice])
                require(
                    ids.max(initial=0) <= np.iinfo(id_type).max,
                    f"an id exceeds {id_type}",
                )
                counts = -(-doc_lengths // capacity)
                doc_idx = runs.owners(counts)
                chunk_idx = runs.ranges(np.zeros_like(counts), counts)
                length = np.minimum(
                    doc_lengths[doc_idx] - chunk_idx * capacity, capacity
                )
                ends = np.cumsum(length)
                checksums = [
                    zlib.crc32(ids[a:b])
                    for a, b in zip(ends - length, ends, strict=True)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": chunk_idx * capacity,
                        "length": length,
                        "ids": runs.as_binary(ids.astype(id_type, copy=False), length),
                        "ids_crc32": pa.array(checksums, pa.int64()),
                    }
                )

    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    return map_batches(texts_df, chunk_batches, schema)


def pack(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, leaving no gaps between chunks.

    `chunks_df` requires `doc_id`, `piece` and `length`. Raises unless every length is between 1 and
    `capacity`. Other columns pass through, but existing `sequence_id` and `offset` columns are
    overwritten. Duplicate rows each get their own slot, and empty input yields empty output.
    """
    staged_df = materialize(
        chunks_df.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"),
            col("length").cast("long"),
            # Rank by hash so that adjacent input rows are spread across sequences.
            xxhash64("doc_id", "piece").alias("draw"),
            struct("*").alias("given"),
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    require(None not in histogram, f"every piece needs a length from 1 to {capacity}")

    ranked_df = with_running_total(
        staged_df.drop("given"), ["length"], ["draw", "row"], lit(1), "rank"
    )
    schema = ", ".join(f"{name} long" for name in SlotRun._fields)
    plan_df = create_small_dataframe(
        chunks_df.sparkSession, plan_slots(histogram, capacity), schema
    )
    assignments_df = ranked_df.join(_explode_slots(plan_df), ["length", "rank"])
    return staged_df.join(assignments_df, "row").select(
        "given.*", "sequence_id", "offset"
    )


def sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan slots by best-fit decreasing: longest chunk first, into the fullest sequence it fits.

    Consecutive sequences with equal free space are filled as one range. Each length splits at most
    two ranges, so there are at most `2 * capacity` ranges regardless of the chunk counts.
    """
    index, plan = _FreeSpaceIndex(), []
    index.put(capacity, range(sum(histogram.values())))
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, candidates = index.take_tightest(length)
            # Once a sequence receives a chunk, it stays the best fit until no more chunks fit.
            per_seq = min(free // length, count - rank)
            filled = candidates[: (count - rank) // per_seq]
            plan.append(
                SlotRun(
                    length,
                    rank,
                    per_seq * len(filled),
                    filled[0],
                    per_seq,
                    capacity - free,
                )
            )
            index.put(free, candidates[len(filled) :])
            index.put(free - per_seq * length, filled)
            rank += per_seq * len(filled)
    return plan


class _FreeSpaceIndex:
    """Ranges of sequence IDs, indexed by the free space per sequence."""

    def __init__(self) -> None:
        self._rooms: list[int] = []
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def put(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            bisect.insort(self._rooms, free_space)
            self._ranges[free_space].append(sequence_ids)

    def take_tightest(self, length: int) -> tuple[int, range]:
        free_space = self._rooms.pop(bisect.bisect_left(self._rooms, length))
        return free_space, self._ranges[free_space].pop()


def _explode_slots(plan_df: DataFrame) -> DataFrame:
    return (
        plan_df.withColumn(
            "part", expr(f"explode(sequence(0, slots - 1, {_SLOTS_PER_PART}))")
        )
        .repartition(shuffle_partitions(plan_df), "length", "first_rank", "part")
        .withColumn(
            "slot",
            expr(
                f"explode(sequence(part, least(part + {_SLOTS_PER_PART}, slots) - 1))"
            ),
        )
        .selectExpr(
            "length",
            "first_rank + slot AS rank",
            "first_sequence + slot div per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )
