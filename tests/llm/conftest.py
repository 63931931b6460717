"""Shared vocabulary and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import pytest
import tiktoken

from tripwright.llm.vocabulary import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def tokens() -> list[bytes]:
    return read_ranks()


@pytest.fixture(scope="session")
def encoder(tokens) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
