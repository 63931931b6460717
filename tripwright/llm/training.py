"""Training data sampling for classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.batches import sanitise_text

MAX_DOCUMENTS = 20_000
MAX_BYTES = 128 * 1024 * 1024


def in_fold(num_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Return whether the ID's CRC-32 modulo ``num_folds`` equals ``fold``; false for a null ID."""
    return (
        F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Sample ``doc_id``, ``text`` and ``label`` rows, up to ``max_documents`` and ``max_bytes``.

    Texts are never truncated. Rows are selected by a hash of ``doc_id``, so the sample does not
    depend on input order or partitioning. Labels other than 0 and 1 are ignored. IDs that have
    conflicting labels or are duplicated in ``docs`` are excluded as ambiguous.
    """
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    consistent_labels = (
        labels.select("doc_id", F.col(label_column).cast("double").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    doc_sizes = (
        texts.groupBy("doc_id")
        .agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("copies"))
        .filter((F.col("copies") == 1) & (F.col("size") <= max_bytes))
    )
    sort_keys = (F.xxhash64("doc_id"), F.col("doc_id"))
    sampled_labels = (
        consistent_labels.join(doc_sizes, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("so_far", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(F.col("so_far") <= max_bytes)
        .select("doc_id", "label")
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
