"""Language identification with a word-based backoff model.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its known character 4-grams, backing off to 3-grams and so on down to
unigrams (Jauhiainen, Linden and Jauhiainen, "HeLI, a Word-Based Backoff Method", 2016).

No features are pruned. The most frequent ones (the *head*) are sent to every executor. The rest
(the *tail*) stay in a DataFrame and are joined in as needed: whole words first, then n-grams for
only those OOV words that cannot be scored from the head alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    splitmix64,
    split_batches,
    sum_segments,
    make_text_udf,
    sanitise_text,
)
from tripwright.llm.expressions import unique_column_name
from tripwright.llm.words import TokenizedTexts
from tripwright.operators import sieve
from tripwright.scratch import keeps_only_result, materialize, materialize_with_count

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000

# Level 0 holds whole words; level n holds character n-grams.
_WORD_LEVEL = 0
_NGRAM_LEVELS = (4, 3, 2, 1)
_BACKOFF_LEVELS = (_WORD_LEVEL, *_NGRAM_LEVELS)
_SMOOTHING_COUNT = 0.1
_COUNT_SLICE_BYTES = 4 * 1024 * 1024
_MAX_SCORE_CELLS = 2_000_000

_PREDICTION_SCHEMA = "lang_pred string, score double"
_HEAD_SCHEMA = "level int, key long, language long, gain float"
_HEAD_SUMS_SCHEMA = (
    "digest binary, n_words long, gains array<double>, rare array<string>"
)


@dataclass(frozen=True)
class FeatureTable:
    """A sparse feature-by-language table for one backoff level, sorted by feature key.

    ``gain`` is a feature's log frequency in a language minus that of an unseen feature.
    """

    keys: np.ndarray
    bounds: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each key and a mask of the keys present in the table."""
        indices = np.searchsorted(self.keys, keys)
        is_known = indices < len(self.keys)
        is_known[is_known] = self.keys[indices[is_known]] == keys[is_known]
        return indices, is_known

    def sum_gains(
        self, keys, word_indices, n_words: int, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gains summed over its known features, and its known-feature count."""
        indices, is_known = self.find(keys)
        indices = indices[is_known]
        word_indices = word_indices[is_known]
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = expand_ranges(self.bounds[indices], sizes)
        flat_indices = (
            np.repeat(word_indices, sizes) * n_languages + self.language[entries]
        )
        sums = np.bincount(
            flat_indices, self.gain[entries], n_words * n_languages
        ).reshape(n_words, n_languages)
        return sums, np.bincount(word_indices, minlength=n_words)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``languages`` sorted by name, their document log priors, and features.

    ``tables`` holds the head. ``tail`` holds the remaining features, or is ``None`` if there are
    none. The tail identifies whole words by their ``word`` string and n-grams by their hash ``key``.
    """

    languages: list[str]
    log_priors: np.ndarray
    tables: dict[int, FeatureTable]
    tail: DataFrame | None = None

    def identify(self, texts: pa.Array) -> dict[str, object]:
        """Return the most likely language and its confidence score for each text."""
        if self.tail is not None:
            raise ValueError("a model with a tail needs Spark; use identify_languages")
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED_LANGUAGE] * len(texts),
                "score": np.zeros(len(texts)),
            }
        tokens = TokenizedTexts(texts)
        words, word_offsets = _extract_words(tokens.vocabulary)
        return self._verdicts(
            *_sum_gains_per_text(tokens, word_offsets, self._word_gains(words))
        )

    def _verdicts(self, sums: np.ndarray, n_words: np.ndarray) -> dict[str, object]:
        # Words within a text are highly correlated, so treat n words as sqrt(n) observations.
        logits = (sums + self.log_priors) / np.maximum(n_words, 1)[:, None] ** 0.5
        confidence = 1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1)
        language_ids = np.where(n_words > 0, logits.argmax(1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(language_ids)
        return {"lang_pred": labels, "score": np.where(n_words > 0, confidence, 0.0)}

    def _word_gains(
        self, words: pa.Array, *tail_tables: dict[int, FeatureTable]
    ) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for level in _BACKOFF_LEVELS:
            keys, word_indices = _hash_features(words.take(unscored), level)
            partial_sums = [
                tables[level].sum_gains(
                    keys, word_indices, len(unscored), len(self.languages)
                )
                for tables in (self.tables, *tail_tables)
            ]
            sums, match_counts = map(sum, zip(*partial_sums))
            has_match = match_counts > 0
            gains[unscored[has_match]] = sums[has_match] / match_counts[has_match, None]
            unscored = unscored[~has_match]
        return gains

    def _slice_bytes(self) -> int:
        return 4 * _MAX_SCORE_CELLS // max(len(self.languages), 4)

    def _sum_head(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum each text's gains over its head words, and list the remaining words in ``rare``."""
        for batch in split_batches(batches, "text", self._slice_bytes()):
            tokens = TokenizedTexts(batch["text"])
            words, word_offsets = _extract_words(tokens.vocabulary)
            gains, match_counts = self.tables[_WORD_LEVEL].sum_gains(
                *_hash_features(words, _WORD_LEVEL), len(words), len(self.languages)
            )
            sums, n_words = _sum_gains_per_text(tokens, word_offsets, gains)
            rare_offsets = sizes_to_offsets(match_counts == 0)[word_offsets]
            rare_by_token = pa.ListArray.from_arrays(
                rare_offsets, words.filter(match_counts == 0)
            )
            rare_words = rare_by_token.take(tokens.codes)
            text_offsets = rare_words.offsets.to_numpy()[tokens.bounds]
            columns = {
                "digest": batch["digest"],
                "n_words": n_words,
                "gains": _matrix_to_list_array(sums),
                "rare": pa.ListArray.from_arrays(text_offsets, rare_words.flatten()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def _score_covered(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add ``gains`` for OOV words whose longest n-grams are all in the head; null otherwise."""
        level = max(_NGRAM_LEVELS)
        for batch in split_batches(batches, "word", self._slice_bytes()):
            words = batch["word"].unique()
            keys, word_indices = _hash_features(words, level)
            match_counts = np.bincount(
                word_indices[self.tables[level].find(keys)[1]], minlength=len(words)
            )
            ngram_counts = np.bincount(word_indices, minlength=len(words))
            covered = words.filter((match_counts == ngram_counts) & (match_counts > 0))
            indices = pc.index_in(batch["word"], covered)
            yield batch.append_column(
                "gains", _matrix_to_list_array(self._word_gains(covered)).take(indices)
            )

    def _list_missing(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit a row for each of a word's n-grams that is missing from the head."""
        for batch in split_batches(batches, "word"):
            for level in _NGRAM_LEVELS:
                keys, word_indices = _hash_features(batch["word"], level)
                is_missing = ~self.tables[level].find(keys)[1]
                columns = {
                    "word_id": batch["word_id"].take(word_indices[is_missing]),
                    "level": np.full(is_missing.sum(), level, np.int32),
                    "key": keys[is_missing],
                }
                yield pa.RecordBatch.from_pydict(columns)

    def _score_rare(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score words using both the head and the tail ``features`` joined to them."""
        for batch in split_batches(batches, "word", self._slice_bytes()):
            tail_features = pa.table(
                pa.RecordBatch.from_struct_array(batch["features"].flatten())
            )
            distinct = tail_features.group_by(
                tail_features.column_names, use_threads=False
            ).aggregate([])
            gains = self._word_gains(batch["word"], _build_feature_tables(distinct))
            yield pa.RecordBatch.from_pydict(
                {"word": batch["word"], "gains": _matrix_to_list_array(gains)}
            )

    def _judge_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["gains"].flatten().to_numpy().reshape(-1, len(self.languages))
            predictions = self._verdicts(sums, batch["n_words"].to_numpy())
            yield pa.RecordBatch.from_pydict(
                {"text_id": batch["text_id"], **predictions}
            )


def fit_language_model(
    docs: DataFrame, max_words: int = 600_000, max_ngrams: int = 100_000
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of every ``text`` with a ``lang`` label.

    Duplicate rows are counted and no features are pruned. The head holds up to ``max_words`` word
    entries and ``max_ngrams`` entries per n-gram length. These limits bound the data collected to
    the driver and sent to executors; they affect performance but not the scores.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitise_text("text").alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED_LANGUAGE)
    )
    label_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    languages = [row[0] for row in label_counts]
    doc_counts = np.array([row[1] for row in label_counts])
    if not languages:
        return LanguageModel([], doc_counts, {})
    language_id = F.array_position(F.lit(languages), F.col("lang")) - 1
    head_capacity = F.when(F.col("level") == _WORD_LEVEL, max_words).otherwise(
        max_ngrams
    )
    features = _compute_feature_gains(
        labelled.select(language_id.alias("language"), "text"), head_capacity
    )
    head, remainder = _split_head_and_tail(features, "overall", head_capacity)
    tail = None if remainder is None else remainder.drop("overall")
    log_priors = np.log(doc_counts / doc_counts.sum())
    tables = _build_feature_tables(
        head.drop("overall").mapInArrow(_hash_word_keys, _HEAD_SCHEMA).toArrow()
    )
    return LanguageModel(languages, log_priors, tables, tail)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score`` (0 to 1).

    Predictions use only ``text``, without truncation. Existing columns with the same names are
    overwritten, and all rows are preserved. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Texts with only unseen letters get the
    most common language, and ties are broken by language name. A model without a tail runs in a
    single pass with no shuffle.
    """
    prediction_col = unique_column_name(docs.columns, "language")
    new_columns = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        with_language(docs, model, prediction_col)
        .withColumns(new_columns)
        .drop(prediction_col)
    )


def with_language(docs: DataFrame, model: LanguageModel, column: str) -> DataFrame:
    """Add the ``identify_languages`` output as a struct ``column``, which must not already exist."""
    text = sanitise_text("text")
    if model.tail is None:
        identify_udf = make_text_udf(
            model.identify, _PREDICTION_SCHEMA, model._slice_bytes()
        )
        return docs.withColumn(column, identify_udf(text))
    join_key = unique_column_name([*docs.columns, column], "digest")
    digest = F.unhex(F.md5(text))
    predictions = _predict_with_tail(
        docs.select(digest.alias("digest"), text.alias("text")), model
    )
    prediction_struct = F.struct("lang_pred", "score").alias(column)
    keyed_predictions = predictions.select(
        F.col("digest").alias(join_key), prediction_struct
    )
    return (
        docs.withColumn(join_key, digest)
        .join(keyed_predictions, join_key, "left")
        .drop(join_key)
    )


@keeps_only_result
def _compute_feature_gains(labelled: DataFrame, room: Column) -> DataFrame:
    """Return the ``gain`` of each observed (feature, language) pair and its ``overall`` count."""
    word_counts = materialize(
        labelled.mapInArrow(_count_words, "language long, word string, n long")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    ngram_counts = materialize(
        word_counts.mapInArrow(
            _count_features, "level int, language long, key long, n long"
        )
        .groupBy("level", "language", "key")
        .agg(F.sum("n").alias("n"))
    )
    counts = word_counts.withColumn("level", F.lit(_WORD_LEVEL)).unionByName(
        ngram_counts, allowMissingColumns=True
    )
    totals = counts.groupBy("level", "language").agg(F.sum("n").alias("total"))
    totals = totals.withColumn(
        "greatest", F.max("total").over(Window.partitionBy("level"))
    )
    gain = F.log(F.col("n") / F.col("total")) - F.log(
        _SMOOTHING_COUNT / F.col("greatest")
    )
    overall_count = _overall_count(counts, room).alias("overall")
    return counts.join(F.broadcast(totals), ["level", "language"]).select(
        "level",
        "key",
        "word",
        "language",
        gain.cast("float").alias("gain"),
        overall_count,
    )


def _overall_count(counts: DataFrame, room: Column) -> Column:
    """Return the cross-language count used to rank a feature for inclusion in the head.

    Only the top ``room`` counts of each level are summed. That subset is bounded by the head's
    capacity, so it can be sent to the executors to avoid shuffling the vocabulary.
    """
    top_counts, remainder = _split_head_and_tail(counts, "n", room)
    if remainder is None:
        return F.col("n")
    # Features with colliding hashes are ranked together, which does not affect scores.
    feature_hash = F.xxhash64("level", "key", "word")
    lookup = (
        top_counts.select(feature_hash.alias("feature"), "n")
        .toArrow()
        .sort_by("feature")
    )
    keys = lookup["feature"].to_numpy()
    prefix_sums = sizes_to_offsets(lookup["n"].to_numpy())

    def sum_top_counts(feature_hashes: pa.Array) -> pa.Array:
        start, end = (
            np.searchsorted(keys, feature_hashes, side) for side in ("left", "right")
        )
        return pa.array(prefix_sums[end] - prefix_sums[start])

    return F.arrow_udf(sum_top_counts, "long")(feature_hash)


def _split_head_and_tail(
    entries: DataFrame, count_col: str, room: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Return at most ``room`` top entries per level by ``count_col``, and the rest (or ``None``)."""
    # Find the cutoff from a histogram of counts to avoid ranking every entry.
    count_window = Window.partitionBy("level").orderBy(F.desc(count_col))
    cutoffs = (
        entries.groupBy("level", count_col)
        .agg(F.count("*").alias("entries"))
        .withColumn("so_far", F.sum("entries").over(count_window))
        .filter(F.col("so_far") > room)
        .groupBy("level")
        .agg(F.max(count_col))
        .collect()
    )
    is_tail = F.lit(False)
    for level, cutoff in cutoffs:
        is_tail |= (F.col("level") == level) & (F.col(count_col) <= cutoff)
    return entries.filter(~is_tail), entries.filter(is_tail) if cutoffs else None


@keeps_only_result
def _predict_with_tail(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a prediction for each distinct text. Words in the head are never shuffled."""
    head_model = replace(model, tail=None)
    # Row IDs compress well in a shuffle, unlike digests. Materialize them so that they are stable.
    text_id = F.monotonically_increasing_id()
    head_sums = _deduplicate_by_digest(
        materialize(
            texts.mapInArrow(head_model._sum_head, _HEAD_SUMS_SCHEMA).withColumn(
                "text_id", text_id
            )
        )
    )
    rare_gains = _score_rare_words(
        head_sums.select("text_id", F.explode("rare").alias("word")), model
    )
    gain_sums = (
        F.sum(
            F.when(F.col("language") == language_id, F.col("gain")).otherwise(
                F.col("gains")[language_id]
            )
        )
        for language_id in range(len(model.languages))
    )
    # Repartition before aggregating. The joins spread a text's words across all partitions, so
    # map-side aggregation would combine few rows while widening each to one column per language.
    return (
        head_sums.select("text_id", "n_words", "gains")
        .unionByName(rare_gains, allowMissingColumns=True)
        .repartition("text_id")
        .groupBy("text_id")
        .agg(F.sum("n_words").alias("n_words"), F.array(*gain_sums).alias("gains"))
        .mapInArrow(head_model._judge_sums, f"text_id long, {_PREDICTION_SCHEMA}")
        .join(head_sums.select("text_id", "digest"), "text_id")
        .drop("text_id")
    )


def _deduplicate_by_digest(head_sums: DataFrame) -> DataFrame:
    """Keep one row per ``digest``, shuffling full rows only for possible duplicates."""
    duplicate_digests, count = materialize_with_count(
        head_sums.groupBy("digest").count().filter("count > 1")
    )
    possible_duplicates, unique_rows = sieve.split(
        head_sums, duplicate_digests, "digest", count
    )
    return unique_rows.unionByName(
        materialize(possible_duplicates.dropDuplicates(["digest"]))
    )


def _score_rare_words(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the gains that each occurrence of a non-head word contributes to its text.

    A tail word produces one ``gain`` row per ``language`` it was seen in. An OOV word produces a
    single row with a ``gains`` array.
    """
    tail_words = model.tail.filter(F.col("level") == _WORD_LEVEL).select(
        "word", "language", "gain"
    )
    is_oov = F.isnull("gain")
    joined = materialize(
        occurrences.join(tail_words, "word", "left").withColumn(
            "word", F.when(is_oov, F.col("word"))
        )
    )
    oov_gains = _score_unknown_words(
        joined.filter(is_oov).select("text_id", "word"), model
    )
    return (
        joined.filter(~is_oov)
        .unionByName(oov_gains, allowMissingColumns=True)
        .drop("word")
    )


def _score_unknown_words(occurrences: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``gains`` to each OOV word occurrence, shuffling only words that may need the tail."""
    head_model = replace(model, tail=None)
    head_scores = materialize(
        occurrences.mapInArrow(
            head_model._score_covered, "text_id long, word string, gains array<double>"
        )
    )
    unscored = head_scores.filter(F.isnull("gains")).drop("gains")
    word_gains = materialize(
        _score_with_backoff(materialize(unscored.select("word").distinct()), model)
    )
    return head_scores.filter(F.isnotnull("gains")).unionByName(
        unscored.join(word_gains, "word")
    )


def _score_with_backoff(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the per-language ``gains`` of OOV words using n-gram backoff."""
    head_model = replace(model, tail=None)
    tail_ngrams = model.tail.filter(F.col("level") != _WORD_LEVEL).drop("word")
    # Words with colliding hashes also receive each other's n-grams, which does not affect scores.
    word_id = F.xxhash64("word")
    tail_features = (
        words.withColumn("word_id", word_id)
        .mapInArrow(head_model._list_missing, "word_id long, level int, key long")
        # Force a sort-merge join: Spark estimates this side from the smaller input and would broadcast it.
        .hint("merge")
        .join(tail_ngrams, ["level", "key"])
        .groupBy("word_id")
        .agg(F.collect_set(F.struct(*tail_ngrams.columns)).alias("features"))
    )
    return words.join(tail_features, word_id == F.col("word_id"), "left").mapInArrow(
        head_model._score_rare, "word string, gains array<double>"
    )


def _sum_gains_per_text(
    tokens: TokenizedTexts, word_offsets, gains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate per-word gains into each text's total gains and word count."""
    token_gains = sum_segments(gains, word_offsets)
    sums = [
        sum_segments(column[tokens.codes], tokens.bounds)
        for column in token_gains.T.copy()
    ]
    return np.column_stack(sums), sum_segments(
        np.diff(word_offsets)[tokens.codes], tokens.bounds
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().astype(np.float64))


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lowercase runs of letters; return the words and per-token offsets."""
    # Combining marks are part of a word but cannot start one.
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^\PL+|[^\pL\pM]\PL*", " "
    )
    parts = pc.ascii_split_whitespace(normalised)
    flat_parts = parts.flatten()
    is_word = pc.not_equal(flat_parts, "").to_numpy(zero_copy_only=False)
    return (
        flat_parts.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def _hash_features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash keys of the words' features at ``level``, and each key's word index."""
    if level > 1:
        words = pc.binary_join_element_wise(" ", words, " ", "")
    text = flatten_bytes(words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    word_indices = np.arange(len(words))
    if level == _WORD_LEVEL:
        positions = expand_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        return (
            sum_segments(
                splitmix64(code_points + (positions << 21)).view(np.int64), offsets
            ),
            word_indices,
        )
    ngram_counts = np.maximum(lengths - level + 1, 0)
    starts = expand_ranges(offsets[:-1], ngram_counts)
    keys = code_points[starts]
    for step in range(1, level):
        keys = keys * 0x9E3779B97F4A7C15 + code_points[starts + step]
    return keys.view(np.int64), np.repeat(word_indices, ngram_counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts per language in each slice to avoid emitting every occurrence."""
    for batch in split_batches(batches, "text", _COUNT_SLICE_BYTES):
        tokens = TokenizedTexts(batch["text"])
        words, word_offsets = _extract_words(tokens.vocabulary)
        language_ids = np.repeat(batch["language"].to_numpy(), tokens.sizes)
        pair_keys, counts = np.unique(
            language_ids * len(tokens.vocabulary) + tokens.codes, return_counts=True
        )
        language_ids, codes = np.divmod(pair_keys, len(tokens.vocabulary))
        words_per_token = np.diff(word_offsets)[codes]
        columns = {
            "language": np.repeat(language_ids, words_per_token),
            "word": words.take(expand_ranges(word_offsets[codes], words_per_token)),
            "n": np.repeat(counts, words_per_token),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Derive n-gram counts at every level from the distinct word counts."""
    for batch in split_batches(batches, "word"):
        for level in _NGRAM_LEVELS:
            keys, word_indices = _hash_features(batch["word"], level)
            ngrams = (
                batch.select(["language", "n"])
                .take(word_indices)
                .append_column("key", pa.array(keys))
            )
            grouped = pa.table(ngrams).group_by(["language", "key"], use_threads=False)
            counts = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            counts = counts.append_column(
                "level", pa.array(np.full(counts.num_rows, level, np.int32))
            )
            yield from counts.select(["level", "language", "key", "n"]).to_batches()


def _hash_word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace whole-word strings with the hash keys used for head lookups."""
    for batch in split_batches(batches, "word"):
        word_keys, _ = _hash_features(batch["word"].fill_null(""), _WORD_LEVEL)
        keyed = batch.drop_columns("key").append_column(
            "key", pc.coalesce(batch["key"], word_keys)
        )
        yield keyed.select(["level", "key", "language", "gain"])


def _build_feature_tables(features: pa.Table) -> dict[int, FeatureTable]:
    return {
        level: _table(features.filter(pc.field("level") == level))
        for level in _BACKOFF_LEVELS
    }


def _table(features: pa.Table) -> FeatureTable:
    features = features.sort_by([("key", "ascending"), ("language", "ascending")])
    keys, sizes = np.unique(features["key"].to_numpy(), return_counts=True)
    language_ids = features["language"].to_numpy().astype(np.int16)
    return FeatureTable(
        keys, sizes_to_offsets(sizes), language_ids, features["gain"].to_numpy()
    )
