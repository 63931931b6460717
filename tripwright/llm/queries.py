"""Predefined corpus queries over a dataset directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import (
    bpe,
    language,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    quality_classifier,
    quality_rules,
    repeats,
    token_counts,
    warc,
    whitening,
)
from tripwright.llm.training import in_fold, sample_labelled_documents
from tripwright.llm.vocabulary import read_ranks
from tripwright.scratch import materialize, new_scratch_dir
from tripwright.sources.dataset import Dataset

# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

# (steps per unit, origin) of the grid used to quantize embeddings before whitening
EMBEDDING_GRID = (64, 1_000_000)
WHITENED_COMPONENTS = 16

CONTEXT_TOKENS = 2_048


def passage_attention_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of labels."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    held_out = in_fold(*QUALITY_HOLDOUT)
    train_df = sample_labelled_documents(
        docs, dataset.table("labels").filter(~held_out)
    )
    model = quality_classifier.fit_quality_classifier(train_df)
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def boosted_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and boosted trees."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    train_df = sample_labelled_documents(
        docs, dataset.table("labels").filter(~in_fold(*QUALITY_HOLDOUT))
    )
    scored_df = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_quality_rules(train_df)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "tree_score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = Dataset(spark, data_dir).table("documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report the bytes removed and the remaining text.

    A duplicated passage of short words can fall below 400 bytes, so ``n_removed_with_passages``
    and ``clean_text`` also cover the removal of every duplicated sequence of more than 50 words.
    """
    docs = Dataset(spark, data_dir).table("documents").select("doc_id", "text")
    byte_spans_df = repeats.repeated_spans(docs)
    all_spans_df = repeats.union_runs(
        byte_spans_df, repeats.repeated_word_spans(docs, repeats.PASSAGE_WORDS)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    byte_deduped, fully_deduped = (
        repeats.kept_bytes(F.col(name)) for name in ("strings", "either")
    )
    return repeats.with_spans(
        docs, {"strings": byte_spans_df, "either": all_spans_df}
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length(byte_deduped)).alias("n_removed"),
        F.size("strings").cast("long").alias("n_spans"),
        F.sha2(byte_deduped, 256).alias("kept_sha256"),
        (n_bytes - F.length(fully_deduped)).alias("n_removed_with_passages"),
        repeats.remove_spans(F.col("either")).alias("clean_text"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Two documents are connected if their five-word shingle sets are at least 80% similar.
    """
    components_df = near_duplicates.near_duplicate_groups(
        Dataset(spark, data_dir).table("documents")
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512, 1,024, 2,048 or 4,096 tokens."""
    return packing.pack_documents(
        Dataset(spark, data_dir).table("documents"), read_ranks()
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and summarize each page."""
    warc_dir = new_scratch_dir(spark, "warc")
    warc.write_warc(Dataset(spark, data_dir).table("pages"), warc_dir)
    return warc.describe_pages(warc.read_warc(spark, warc_dir).records)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours (excluding self) of embeddings with ids divisible by 100."""
    vectors_df = Dataset(spark, data_dir).table("embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(vectors_df), queries_df)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = read_ranks()
    token_ids = F.col("token_ids")
    # to_json formats numbers several times faster than casting each element to a string.
    ids_string = F.replace(
        F.btrim(F.to_json(token_ids), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    return bpe.encode_documents(
        Dataset(spark, data_dir).table("documents"), vocabulary
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened components, fitted on deduplicated embeddings."""
    quantized = whitening.quantize_vector(F.col("embedding"), *EMBEDDING_GRID).alias(
        "embedding"
    )
    vectors_df = (
        Dataset(spark, data_dir).table("embeddings").select("vec_id", quantized)
    )
    distinct_df = materialize(vectors_df.select("embedding").distinct())
    return whitening.component_report(vectors_df, distinct_df, WHITENED_COMPONENTS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over a 2,048-token context window."""
    docs = Dataset(spark, data_dir).table("documents")
    return token_counts.count_tokens(docs, token_counts.load_token_counter()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases seen at least 100 times."""
    return phrases.find_collocations(Dataset(spark, data_dir).table("documents"))
