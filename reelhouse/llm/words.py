"""Words of whole texts as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A canonical text is its words joined by one
space, in UTF-8, so that every run of words is one slice of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.session import fresh_dir

WORD = "[^\\x20\\x09-\\x0D]+"

#: Odd 64-bit factors of the rolling hashes.
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTORS = (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def stored(df, label: str):
    """The rows of ``df``, written once to the shared work folder and read back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def canonical(text: str | None) -> bytes:
    return b" ".join(text.encode("utf-8", "replace").split()) if text else b""


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordTable:
    """The words of several canonical texts, laid end to end.

    ``buffer`` holds the texts joined by one space; word i is
    ``buffer[starts[i]:ends[i]]``, belongs to text ``owner[i]`` and has the
    64-bit hash ``hashes[i]``. ``first`` has each text's first word and
    ``counts`` its number of words.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = b" ".join(t for t in texts if t)
        raw = np.frombuffer(self.buffer, np.uint8)
        self.counts = np.fromiter((t.count(b" ") + 1 if t else 0 for t in texts), np.int64, len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        gaps = np.flatnonzero(raw == 32)
        self.starts = np.concatenate(([0], gaps + 1)) if len(raw) else np.zeros(0, np.int64)
        self.ends = np.concatenate((gaps, [len(raw)])) if len(raw) else np.zeros(0, np.int64)
        # Prefix sums of byte * factor^position; a word's hash is its share of
        # the sum, divided by factor^start (the factor is odd, so it has an inverse).
        sums = np.zeros(len(raw) + 1, np.uint64)
        sums[1:] = raw
        sums[1:] += np.uint64(1)
        sums[1:] *= _powers(BYTE_FACTOR, len(raw))
        np.cumsum(sums, out=sums)
        inverse = _powers(pow(BYTE_FACTOR, -1, 1 << 64), len(raw))
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts]) if len(raw) else sums[:0]

    def runs(self, length: int, factor: int = WORD_FACTORS[0]) -> np.ndarray:
        """A hash of the ``length`` words from each word on (texts' ends are not heeded)."""
        n = max(0, len(self.hashes) - length + 1)
        out = np.zeros(n, np.uint64)
        for j in range(length):
            out *= np.uint64(factor)
            out += self.hashes[j : j + n]
        return mix(out)

    def whole(self, length: int) -> np.ndarray:
        """The words from which ``length`` words of the same text follow, the word included."""
        left = np.repeat(self.first + self.counts, self.counts) - np.arange(len(self.owner))
        return np.flatnonzero(left >= length)


_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """factor^0 to factor^(n - 1) modulo 2^64, kept for the next call."""
    table = _POWERS.get(factor)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), factor, np.uint64)
        table[0] = 1
        _POWERS[factor] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:]) if len(x) > span else x[:0]
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest and len(x) > rest else x[: 0 if rest else None]


def in_chunks(texts: list, size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive texts that together hold about ``size`` characters, or one text each if longer."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
