"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key() -> Column:
    """Return a 16-byte hash of ``doc_id`` and ``text`` to distinguish rows even if ids repeat."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text")
    ]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, so lambdas do not recompute or copy it per element."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def join_bytes(pieces: Column) -> Column:
    """Concatenate an array of binary values. The casts preserve every byte, even invalid UTF-8."""
    return F.array_join(pieces.cast("array<string>"), "").cast("binary")


def unique_column_name(columns: list[str], name: str) -> str:
    """Return a temporary column name that does not collide with any of ``columns``."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name
