"""Fixtures for the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from garimpo.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, Encoder


@pytest.fixture(scope="session")
def corpus(small_registry: Path) -> Path:
    """Directory containing 1,000 sample documents and their pages, labels and benchmark."""
    return small_registry


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    base_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )
    base_tokenizer.encode_special_tokens = True
    return base_tokenizer


@pytest.fixture(scope="session")
def plain_ids(tokenizer: Tokenizer) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
