"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from holdshort.llm.queries import VOCABULARY
from holdshort.session import session_setting


@pytest.fixture
def spread_out(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a full text to reference token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
