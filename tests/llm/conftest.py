import os
from collections.abc import Iterator

import pytest

from gaugeflow.runtime import session_settings
from tests.llm.building import SMALL_CHUNKS_CONF


@pytest.fixture
def small_pieces(spark) -> Iterator[None]:
    with session_settings(spark, SMALL_CHUNKS_CONF):
        yield


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Return the directory containing the public BPE rank files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.tiktoken",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
