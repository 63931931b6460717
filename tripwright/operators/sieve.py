"""A bounded-size Bloom filter that drops non-matching rows before a join's shuffle.

The filter is a broadcast table of 64-bit words. It has no false negatives but some false positives,
so the exact join is still required. Exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1_000_000


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, join_key: str, num_keys: int
) -> DataFrame:
    """Filter to rows whose ``join_key`` may be in ``keys``. ``num_keys`` can be an estimate."""
    return split(df, keys, join_key, num_keys)[0]


def split(
    df: DataFrame, keys: DataFrame, join_key: str, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass :func:`apply_bloom_filter` and definite non-matches."""
    word_col, bits_col = (
        f"{max(df.columns, key=len)}_{name}" for name in ("word", "bits")
    )
    key_hash = F.xxhash64(F.col(join_key).cast(df.schema[join_key].dataType))
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, (F.call_function("shiftleft", one, n) for n in bit_offsets)
    )

    bloom_df = keys.groupBy(word_index).agg(F.bit_or(mask)).toDF(word_col, bits_col)
    joined_df = df.join(
        F.broadcast(bloom_df), word_index == _quoted_col(word_col), "left"
    )
    may_match = _quoted_col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop(word_col, bits_col), joined_df.filter(
        ~may_match
    ).drop(word_col, bits_col)


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
