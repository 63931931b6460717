"""Load byte-level BPE vocabularies and split texts at boundaries that no token can span."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tripwright.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]+")


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read ``.tiktoken`` tokens in rank order (default: ``DEFAULT_FILE`` in ``TOKENIZER_DIR``)."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    tokens = {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    }
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must count up from 0 without holes")
    if missing := {bytes([byte]) for byte in range(256)} - set(tokens.values()):
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    return [tokens[rank] for rank in range(len(tokens))]


def build_pretokenizer(texts: Sequence[str]) -> Callable[[str], list[str]]:
    """Return a function that splits any of ``texts`` by ``SPLIT_PATTERN``, matching tiktoken.

    Each Unicode version adds letters and digits, and ``regex`` and tiktoken may support different
    versions. The non-Latin characters in ``texts`` are therefore classified with tiktoken, and the
    pattern is patched wherever the two libraries disagree.
    """
    non_latin = set("".join(_NON_LATIN_PATTERN.findall("".join(texts))))
    pattern = SPLIT_PATTERN
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}") if non_latin else ():
        encoding = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_matches = set(
            encoding.decode(encoding.encode_ordinary("".join(non_latin)))
        )
        if mismatches := tiktoken_matches ^ set(
            regex.findall(char_class, "".join(non_latin))
        ):
            pattern = pattern.replace(
                char_class, f"[{char_class}~~[{''.join(sorted(mismatches))}]]"
            )
    return functools.partial(
        regex.compile(pattern, regex.VERSION1).findall, concurrent=False
    )


class TextChunks:
    """Texts split between a visible character and a space, which ``SPLIT_PATTERN`` never spans.

    Most chunks in a batch are duplicates, so expensive steps only need to process the ``distinct``
    ones.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self._chunks = to_binary_array(data, boundaries).dictionary_encode()
        self._text_bounds = np.searchsorted(boundaries, text_offsets)

    def distinct(self) -> list[str]:
        """Return the distinct chunks in order, concatenated where the join is a split boundary."""
        data, offsets = flatten_bytes(self._chunks.dictionary)
        return (
            to_binary_array(data, offsets[~_word_end_mask(data)[offsets]])
            .view(pa.string())
            .to_pylist()
        )

    def spread(
        self, pieces: np.ndarray, byte_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the pieces of the distinct chunks back to the original texts, using their byte sizes.

        Returns the flattened pieces of all texts in order, and the per-text offsets into them.
        """
        offsets = np.searchsorted(
            sizes_to_offsets(byte_sizes), flatten_bytes(self._chunks.dictionary)[1]
        )
        chunk_pieces = pa.ListArray.from_arrays(offsets, pieces).take(
            self._chunks.indices
        )
        return (
            chunk_pieces.flatten().to_numpy(),
            chunk_pieces.offsets.to_numpy()[self._text_bounds],
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    return is_end
