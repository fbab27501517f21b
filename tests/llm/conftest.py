"""Fixtures for `SubwordTokenizer` and the reference Hugging Face tokenizer."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from termkin.llm.subwords import DEFAULT_TOKENIZER, SubwordTokenizer


@pytest.fixture(scope="session")
def subwords():
    return SubwordTokenizer.load()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def plain_ids(library):
    """Return a function that encodes a full text directly with the `tokenizers` library."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
