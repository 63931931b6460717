"""Buffered random-access reads and searches over files of any size."""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow.fs

FETCH_BYTES = 8 * 1024 * 1024
MAX_MATCH_BYTES = 16

_SEARCH_BYTES = 4096


class ByteSource:
    """Reader over ``size`` bytes, backed by ``fetch(count, start)``. Buffers the last fetch."""

    def __init__(
        self,
        size: int,
        fetch: Callable[[int, int], bytes],
        read_ahead: int = FETCH_BYTES,
    ):
        self.size = size
        self._fetch = fetch
        self._ahead = read_ahead
        self._start, self._held = 0, b""

    @classmethod
    def of(cls, data: bytes, read_ahead: int = FETCH_BYTES) -> ByteSource:
        return cls(
            len(data), lambda count, start: data[start : start + count], read_ahead
        )

    def read(self, start: int, count: int) -> bytes:
        """Return ``count`` bytes from offset ``start``, or fewer at the end of the source."""
        stop = min(start + count, self.size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._held):
            self._start = start
            self._held = self._fetch(
                min(max(count, self._ahead), self.size - start), start
            )
        return self._held[start - self._start : stop - self._start]

    def has(self, expected: bytes, offset: int) -> bool:
        return self.read(offset, len(expected)) == expected

    def find(self, pattern: re.Pattern[bytes], start: int, stop: int) -> int:
        """Return the offset of the first match starting in ``[start, stop)``, or ``stop`` if none.

        Supports matches up to ``MAX_MATCH_BYTES`` bytes long.
        """
        for offset in range(start, min(stop, self.size), _SEARCH_BYTES):
            match = pattern.search(self.read(offset, _SEARCH_BYTES + MAX_MATCH_BYTES))
            if match and match.start() < _SEARCH_BYTES:
                return min(offset + match.start(), stop)
        return stop


@contextmanager
def open_source(file: str) -> Iterator[ByteSource]:
    """Open a file URI, as listed by Spark, using the Arrow filesystem for its scheme."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(urllib.parse.quote(file, ":/@"))
    with filesystem.open_input_file(path) as handle:
        yield ByteSource(handle.size(), handle.read_at)


def can_open(file: str) -> bool:
    try:
        with open_source(file):
            return True
    except (pyarrow.ArrowException, OSError):
        return False
