"""Round-trip tests for the range coder and token files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from holdshort.errors import ValidationError
from holdshort.llm import queries, range_coder
from holdshort.llm.token_files import Block, read_token_files, write_token_files
from holdshort.llm.tokens import Encoder
from holdshort.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(queries.VOCABULARY, end_id=2)


def expected_token_output(rows, plain_ids):
    """Return the expected token file records. The input rows must be sorted by document ID."""
    token_arrays = [np.array([*plain_ids(text), 2], "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids.tobytes())
        for (doc_id, _), offset, token_ids in zip(
            rows, offsets, token_arrays, strict=False
        )
    ]


def bits_per_id(token_ids):
    encoded = range_coder.encode(token_ids)
    assert np.array_equal(range_coder.decode(encoded), token_ids)
    return 8 * len(encoded) / len(token_ids)


@settings(max_examples=60, deadline=None, database=None)
@given(
    phrase=st.lists(
        st.integers(0, 3) | st.integers(0, range_coder.ID_LIMIT - 1), min_size=1
    ),
    repeats=st.integers(1, 200),
)
def test_range_coder_round_trips_arbitrary_ids(phrase, repeats):
    bits_per_id(np.array(phrase * repeats, np.uint32))


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 200_000
    assert bits_per_id(rng.integers(0, 256, size)) == pytest.approx(8, abs=0.15)
    assert bits_per_id(rng.geometric(0.5, size)) < 2.5
    assert bits_per_id(np.resize(rng.permutation(251), size)) < 0.3
    # Each ID in this cycle has many successors, so predicting the next needs an order-2 context.
    assert bits_per_id(np.resize(rng.integers(0, 256, 3001), size)) < 1.5


def test_range_coder_round_trips_large_alphabet():
    assert (
        bits_per_id(np.random.default_rng(1).integers(0, range_coder.ID_LIMIT, 300_000))
        < 25
    )


def test_block_corruption_is_detected_at_every_offset():
    block = Block(
        pa.array([4, None]), np.array([2, 3]), np.arange(5, dtype="<u4")
    ).to_bytes()
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupted in (flipped, block[:offset]):
            with pytest.raises(ValidationError, match="here is damaged"):
                Block.from_bytes(corrupted, "here")


def test_edge_case_documents_round_trip_in_id_order(
    spark, spread_out, tmp_path, encoder, plain_ids
):
    rng = random.Random(2)
    output_dir = str(tmp_path / "token files")
    texts = [*EDGE_CASE_TEXTS, prose(rng, 60_000), *(prose(rng, n) for n in range(150))]
    rows = [
        *enumerate(texts, start=-20),
        (500, "twice"),
        (500, "twice"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rng.sample(rows, len(rows)))
    )
    index_pdf = write_token_files(
        docs_df, encoder, output_dir, block_bytes=2000, blocks_per_file=2
    ).toPandas()

    assert_rows_equal(
        read_token_files(spark, output_dir), expected_token_output(rows, plain_ids)
    )
    file_sizes = {path.name: path.stat().st_size for path in tmp_path.glob("*/*.ids")}
    assert file_sizes == dict(index_pdf.groupby("file").n_bytes.sum()) and 8 < len(
        file_sizes
    ) < len(index_pdf)


def test_stored_tokens_query_matches_file_contents(spark, small_dir, plain_ids):
    rows = sorted(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in expected_token_output(rows, plain_ids)
    ]
    assert_rows_equal(queries.stored_tokens(spark, small_dir), expected)


def test_rejects_overwrites_and_corrupt_files(spark, tmp_path, encoder):
    docs_df = documents(spark, ["some words"])
    write_token_files(docs_df, encoder, str(tmp_path))
    with pytest.raises(ValidationError, match="not empty"):
        write_token_files(docs_df, encoder, str(tmp_path))
    (file,) = tmp_path.glob("*.ids")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PySparkException, match=f"{file.name} is damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
