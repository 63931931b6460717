"""Document quality filter: two fixed base rules plus boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.batches import make_text_udf, sanitise_text
from tripwright.llm.boosting import Forest, fit_forest
from tripwright.llm.words import (
    RATE_FEATURES,
    TokenizedTexts,
    count_lines,
    count_segment_features,
    compute_rate_features,
)

FEATURES = (*RATE_FEATURES, "duplicate_lines", "log_words_per_line")

# Increasing any of these features must never raise the score, regardless of the training labels.
MONOTONIC_CONSTRAINTS = {
    "symbol_chars": -1,
    "exclaiming_chars": -1,
    "letterless_words": -1,
    "shouted_words": -1,
    "stuttered_words": -1,
    "words_in_repeated_triples": -1,
    "duplicate_lines": -1,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_quality_rules(
    sample: DataFrame, monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS
) -> Forest:
    """Fit the boosted trees on the output of ``training.sample_labelled_documents``.

    The sample's size limits bound how much data is collected to the driver. ``monotonic`` maps
    names in ``FEATURES`` to a monotonic constraint: 1 (increasing) or -1 (decreasing).
    """
    if unknown := set(monotonic) - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    features_udf = make_text_udf(
        lambda texts: {"row": list(_compute_text_features(texts)[1])},
        "row array<float>",
    )
    table = sample.select(
        "doc_id", "label", features_udf("text")["row"].alias("row")
    ).toArrow()
    table = table.sort_by("doc_id")
    features = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    constraints = np.array([monotonic.get(name, 0) for name in FEATURES])
    return fit_forest(features, table["label"].to_numpy(), constraints)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``text`` statistics and quality filter results in a single pass, without a shuffle.

    Words are delimited by ASCII whitespace. The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``tree_score``: the predicted probability that the text is high quality;
    - ``kept``: whether the text passes both the base rules and the score threshold.

    Existing columns with these names are overwritten. All rows, including duplicates, are retained
    and scored independently. Null or empty text has counts of 0 and fails the base rules.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts, features = _compute_text_features(texts)
        return {**counts, "tree_score": forest.score(features)}

    schema = (
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS) + ", tree_score double"
    )
    stats = make_text_udf(score_batch, schema)(sanitise_text("text"))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("tree_score") >= min_score)
    scored_df = docs.withColumns(
        {name: stats[name] for name in (*_COUNT_COLUMNS, "tree_score")}
    )
    return scored_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def _compute_text_features(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the count columns and a feature matrix with one row of ``FEATURES`` per text."""
    words = TokenizedTexts(texts)
    counts = count_segment_features(words, words.bounds)
    n_lines, n_dup_lines = count_lines(texts)
    count_values = (
        counts["words"],
        counts["chars"],
        counts["symbol_chars"],
        n_dup_lines,
        counts["words_in_repeated_triples"],
    )
    n_lines = np.maximum(n_lines, 1)
    features = np.column_stack(
        [
            compute_rate_features(counts),
            n_dup_lines / n_lines,
            np.log1p(words.sizes / n_lines),
        ]
    )
    return dict(zip(_COUNT_COLUMNS, count_values)), features.astype(np.float32)
