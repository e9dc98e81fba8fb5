"""Tests for sequence packing against naive best-fit decreasing and the `tokenizers` library."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from holdshort.errors import ValidationError
from holdshort.llm import packing, queries, tokens
from holdshort.sources.tables import read_table, create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_conflicting_columns,
)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def chunk_documents(rows, tokenize, capacity, id_type="<u4"):
    for doc_id, text in rows:
        ids = np.array([*tokenize(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.astype(
                id_type
            ).tobytes(), zlib.crc32(chunk)


def check_contiguous_and_get_loads(packed_pdf):
    loads = []
    for _, chunks in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert list(chunks.offset) == list(chunks.length.cumsum() - chunks.length)
        loads.append(chunks.length.sum())
    return sorted(loads)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_for_any_cache_size(name, monkeypatch):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    encoder = tokens.Encoder.from_file(name, end_id=2)
    rng = random.Random(0)
    for cache_bytes in (1 << 30, 1 << 30, 8_000, 8_000, 0):
        monkeypatch.setattr(tokens, "_MEMORY_BYTES", cache_bytes)
        texts = [*EDGE_CASE_TEXTS, prose(rng, 500)]
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        expected = [[*encoding.ids, 2] for encoding in encodings]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 3 * seed + 1), k=400)
    loads = Counter()
    for run in packing.plan_slots(Counter(lengths), 64):
        for slot in range(run.slots):
            loads[run.first_sequence + slot // run.per_sequence] += run.length
    assert sorted(loads.values()) == best_fit_loads(lengths, 64)


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 4097)}
    plan = packing.plan_slots(histogram, 4096)
    assert len(plan) < 20_000 and sum(run.slots for run in plan) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("width", [4, 2])
def test_packs_edge_case_and_duplicate_documents_without_token_loss(
    spark, spread_out, plain_ids, width
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        *(prose(rng, n % 30) for n in range(200)),
    ]
    rows = [*enumerate(texts), *[(7, "the same row")] * 600, (None, "no id")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    encoder = tokens.Encoder.from_file(queries.VOCABULARY, 1)
    id_type = f"<u{width}"
    chunks = packing.cut_pieces(docs, encoder, 32, id_type)
    packed = packing.pack(with_conflicting_columns(chunks), 32)

    assert_rows_equal(
        packed.select(chunks.columns), chunk_documents(rows, plain_ids, 32, id_type)
    )
    packed_pdf = packed.toPandas()
    assert check_contiguous_and_get_loads(packed_pdf) == best_fit_loads(
        packed_pdf.length, 32
    )
    ids_by_sequence = dict(
        packing.sequences(packed).select("sequence_id", "ids").collect()
    )
    for chunk in packed_pdf.itertuples():
        assert ids_by_sequence[chunk.sequence_id][width * chunk.offset :].startswith(
            chunk.ids
        )


def test_rejects_token_ids_that_overflow_dtype(spark):
    encoder = tokens.Encoder.from_file(queries.VOCABULARY, end_id=1 << 16)
    with pytest.raises(PythonException, match="an id exceeds <u2"):
        packing.cut_pieces(documents(spark, ["one"]), encoder, 8, "<u2").collect()


def test_query_packs_all_chunks_with_little_unused_capacity(
    spark, small_dir, plain_ids
):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*metadata, checksum)
        for *metadata, _, checksum in chunk_documents(rows, plain_ids, 4096)
    ]
    packed = queries.packed_pieces(spark, small_dir)
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    loads = check_contiguous_and_get_loads(packed.toPandas())
    assert max(loads) <= 4096 and len(loads) <= sum(loads) / 4096 + 2


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValidationError, match="from 1 to 8"):
        packing.pack(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_empty_input_returns_no_rows(spark):
    encoder = tokens.Encoder.from_file(queries.VOCABULARY, 1)
    assert packing.pack(
        packing.cut_pieces(documents(spark, []), encoder, 8), 8
    ).isEmpty()
