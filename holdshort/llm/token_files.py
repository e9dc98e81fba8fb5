"""Read and write token ids as compressed binary files, sorted by document id.

A folder holds `part-<task>-<number>.ids` files and `index.parquet`, which lists their blocks and is
written last. Each file is a sequence of independently readable blocks of whole documents:

    header     magic, byte lengths of the directory and the ids, CRC-32 of both as stored, CRC-32
               of the decoded ids; all little-endian
    directory  deflated 64-bit integers: all doc_ids, their null flags, then the document lengths
    ids        see `range_coder`, whose model is reset for every block

Executors access the folder through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from holdshort.errors import require
from holdshort.llm import range_coder, runs, tokens
from holdshort.llm.groups import shuffle_partitions, with_running_total
from holdshort.llm.workers import Batches, map_batches, text_slices
from holdshort.sources import files
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_table, write_table

INDEX = "index"
_MAGIC = b"IDS1"
_HEADER = struct.Struct("<4sIIII")
_INDEX_SCHEMA = "file string, position long, n_bytes long, first_doc_id long, last_doc_id long, n_tokens long"


class Block(NamedTuple):
    """The concatenated token ids of a batch of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the block to its on-disk format."""
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        table = np.array(
            [self.doc_ids.fill_null(0).to_numpy(), null_mask, self.lengths], "<i8"
        )
        directory = zlib.compress(table)
        encoded = range_coder.encode(self.ids)
        checksums = zlib.crc32(directory + encoded), zlib.crc32(self.ids)
        return (
            _HEADER.pack(_MAGIC, len(directory), len(encoded), *checksums)
            + directory
            + encoded
        )

    @classmethod
    def from_bytes(cls, data: bytes, location: str) -> "Block":
        """Deserialise a block, raising an error that includes `location` if it is corrupt."""
        error_message = f"the block at {location} is damaged"
        require(len(data) > _HEADER.size, error_message)
        magic, directory_bytes, encoded_bytes, body_crc, ids_crc = _HEADER.unpack_from(
            data
        )
        body = data[_HEADER.size :]
        require(
            magic == _MAGIC and len(body) == directory_bytes + encoded_bytes,
            error_message,
        )
        require(zlib.crc32(body) == body_crc, error_message)
        table = np.frombuffer(zlib.decompress(body[:directory_bytes]), "<i8")
        doc_ids, null_mask, lengths = table.reshape(3, -1)
        ids = range_coder.decode(body[directory_bytes:]).astype(
            tokens.ID_TYPE, copy=False
        )
        require(zlib.crc32(ids) == ids_crc, error_message)
        return cls(pa.array(doc_ids, mask=null_mask.astype(bool)), lengths, ids)


def write_token_files(
    docs: DataFrame,
    encoder: tokens.Encoder,
    folder: str,
    block_bytes: int = tokens.SLICE_BYTES,
    blocks_per_file: int = 128,
) -> DataFrame:
    """Write the token ids of each `text` to a new or empty folder and return the block index.

    A block covers about `block_bytes` of text, or more if one document is longer. A null or empty
    text encodes to just the end id. Every row is a document: null doc_ids sort last, and ties on
    `doc_id` are broken by a hash of the text. Other columns are ignored, and empty input produces
    an empty index. Task retries are idempotent: they overwrite files with identical content.
    """
    spark = docs.sparkSession
    require(
        not files.list_folder(spark, folder),
        f"{folder} is not empty; choose a new folder",
    )
    files.make_folder(spark, folder)
    uri = files.qualify_path(spark, folder)

    def encode_blocks(batches: Batches) -> Iterator[Block]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], block_bytes):
                ids, lengths = encoder.encode(batch["text"][row_slice])
                yield Block(batch["doc_id"][row_slice], lengths, ids)

    def write_partition(batches: Batches) -> Batches:
        blocks = encode_blocks(batches)
        partition_id = TaskContext.get().partitionId()
        for file_num, first in enumerate(blocks):
            file_blocks = itertools.chain(
                [first], itertools.islice(blocks, blocks_per_file - 1)
            )
            yield from _write_file(
                uri, f"part-{partition_id:07d}-{file_num:05d}.ids", file_blocks
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    entries = materialize(
        map_batches(sorted_texts, write_partition, _INDEX_SCHEMA), "blocks"
    )
    index = with_running_total(
        entries, [], ["file", "position"], col("n_tokens"), "start"
    )
    return write_table(index, folder, INDEX)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Blocks are decoded in parallel. A checksum mismatch fails the job.
    """
    uri = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(files.child(root, entry["file"])) as file:
                data = file.read_at(entry["n_bytes"], entry["position"])
            block = Block.from_bytes(
                data, f"byte {entry['position']} of {entry['file']}"
            )
            yield pa.record_batch(
                {
                    "doc_id": block.doc_ids,
                    "start": entry["start"] + runs.starts(block.lengths),
                    "n_tokens": block.lengths,
                    "ids": runs.as_binary(block.ids, block.lengths),
                }
            )

    index = read_table(spark, folder, INDEX)
    entries = index.repartitionByRange(shuffle_partitions(index), "start")
    return map_batches(
        entries, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_file(uri: str, name: str, blocks: Iterator[Block]) -> Batches:
    """Write blocks to a hidden temporary file, yielding an index row for each, then rename it."""
    fs, root = FileSystem.from_uri(uri)
    temp_path = files.child(root, f"_{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, compression=None) as file:
        for block in blocks:
            position, data = file.tell(), block.to_bytes()
            file.write(data)
            yield pa.record_batch(
                {
                    "file": [name],
                    "position": [position],
                    "n_bytes": [len(data)],
                    "first_doc_id": block.doc_ids[:1],
                    "last_doc_id": block.doc_ids[-1:],
                    "n_tokens": [len(block.ids)],
                }
            )
    fs.move(temp_path, files.child(root, name))
