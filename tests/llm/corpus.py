"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pyarrow as pa

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so", "pi"],
    "bb": ["sch", "ü", "berg", "zt", "ach", "öl", "wer", "ig"],
}

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 34",
    "😀 ünï cödé 漢字",
    "\x00\x1c \x0b",
    "a\r\n\r\nb\n",
]


def make_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_junk_text(seed: int, num_words: int) -> str:
    return " ".join(f"{word}###" for word in make_text(seed, num_words).split())


def documents(spark, texts, ids=None, **columns):
    """Return a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    ids = range(len(texts)) if ids is None else ids
    table = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def reference_remove_repeats(
    texts, min_bytes: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return each text's remaining bytes and removed spans, by counting every sliding window."""
    encoded_docs = [(text or "").encode() for text in texts]
    windows = [
        [doc[i : i + min_bytes] for i in range(len(doc) - min_bytes + 1)]
        for doc in encoded_docs
    ]
    counts = collections.Counter(itertools.chain.from_iterable(windows))
    results = []
    for doc, doc_windows in zip(encoded_docs, windows):
        removal_mask = bytearray(len(doc))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(doc, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets, threshold_percent: int = 80
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if x and y and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
