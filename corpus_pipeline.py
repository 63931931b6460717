"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. It
processes the full output of the previous stage, and all but the last preserve the input columns.
Texts are never truncated, temporary columns never collide with input columns, and empty input
produces empty output. The stages limit the Arrow batch size unless the session already sets it.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import (
    language,
    near_duplicates,
    packing,
    quality_classifier,
    repeats,
)
from tripwright.llm.expressions import unique_column_name
from tripwright.llm.memory import limit_arrow_batch_size
from tripwright.llm.training import sample_labelled_documents
from tripwright.llm.vocabulary import read_ranks
from tripwright.scratch import materialize, temporary_scratch
from tripwright.session import build_session
from tripwright.sources.dataset import Dataset

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] = ()
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language confidence score.

    If ``languages`` is given, documents predicted to be in other languages are also dropped. The
    model is trained on the input's ``lang`` column, and its predictions fill nulls in that column.
    If no document has a ``lang``, classification is skipped and every text with a letter is kept.
    """
    limit_arrow_batch_size(spark)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs.columns, "language")
    predicted_lang = F.col(prediction_col)["lang_pred"]
    score = F.col(prediction_col)["score"]
    is_allowed_lang = predicted_lang.isin(*languages) if languages else F.lit(True)
    scored_df = language.with_language(docs, model, prediction_col)
    filtered_df = scored_df.filter(is_allowed_lang & (score >= MIN_LANGUAGE_SCORE))
    return filtered_df.withColumn("lang", F.coalesce("lang", predicted_lang)).drop(
        prediction_col
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    The classifier is trained on the ``labels`` table; if there are no labels, all rows are kept.
    Null text is scored as an empty string, and duplicate rows get the same score.
    """
    limit_arrow_batch_size(spark)
    training_sample = sample_labelled_documents(
        docs, Dataset(spark, sf_dir).table("labels")
    )
    quality = quality_classifier.predict_quality(
        quality_classifier.fit_quality_classifier(training_sample)
    )
    return docs.filter(quality["score"] >= quality_classifier.DEFAULT_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group.

    Groups cover exact duplicates, near duplicates and repeated rows. A null or blank text is never
    treated as a duplicate of another document.
    """
    limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or over 50 words, and update ``n_chars``.

    A row is dropped if only whitespace remains after removal. Texts with nothing to remove are
    kept unchanged, including null and blank ones. Duplicate rows count as repeats of each other,
    so near-duplicate removal runs first.
    """
    limit_arrow_batch_size(spark)
    kept_bytes_col, spans_col = (
        unique_column_name(docs.columns, name)
        for name in ("kept_bytes", "removed_spans")
    )
    spans_df = repeats.remove_repeats(
        docs,
        kept_column=kept_bytes_col,
        spans_column=spans_col,
        min_words=repeats.PASSAGE_WORDS,
    )
    is_unchanged = F.size(spans_col) == 0
    has_content = F.col("text").rlike(r"\S")
    cleaned_df = spans_df.withColumn("text", repeats.remove_spans(F.col(spans_col)))
    cleaned_df = cleaned_df.filter(is_unchanged | has_content).drop(
        kept_bytes_col, spans_col
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all texts and pack them into sequences. See ``pack_documents`` for details."""
    limit_arrow_batch_size(spark)
    return packing.pack_documents(docs, read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, languages: Sequence[str] = ()) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    stage_kwargs = {keep_known_languages: {"languages": languages}}
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--languages", nargs="+", default=(), help="those to keep; by default, all"
    )
    args, spark = parser.parse_args(), build_session()
    with temporary_scratch(spark):
        run(spark, args.data, args.languages).write.parquet(args.output)


if __name__ == "__main__":
    main()
