"""Find benchmark items inside documents by size-partitioned MinHash search.

An item is contained in a document when at least ``threshold`` of its distinct
five-word shingles occur in it. Items are partitioned by length. For each
partition, documents are read through overlapping windows half as long again as its longest
item, so that an item and the window around it are alike enough for MinHash
even in a very long document. An item and a window that share the minimum of
any hash function are a candidate pair, and the item's containment in the whole
document is then counted exactly.

An item with so few shingles that all of them must occur is looked up by its first one, and an item
with fewer words than a shingle by its whole sequence of words.

The items' signatures are sent to all tasks, ``BLOCK_ITEMS`` items at a time. Each block's result is
written before the next block is built, so memory has a fixed bound, and documents are read once for each block.
"""

from __future__ import annotations

import string
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import WordTable, in_chunks, sliding_min, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Hash functions. With windows half as long again as the items, an item at the
#: threshold is missed with a chance below one in a hundred thousand.
HASHES = 32

#: Items whose signatures are held in memory at once.
BLOCK_ITEMS = 100_000

#: Documents are hashed in steps of this many shingles.
STEP = 4

_FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MARKS = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def plain_words(text: str | None) -> bytes:
    """A text's words in lower case without punctuation, joined by one space."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_MARKS).split())


def shingles(plain: bytes) -> set[bytes]:
    words = plain.split()
    return {b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}


def all_needed(plain: bytes, threshold: float) -> bool:
    """Whether an item counts as contained only if none of its shingles is missing."""
    count = max(1, len(shingles(plain)))
    return (count - 1) / count < threshold


def holds(plain: bytes, item: bytes) -> bool:
    """Whether all shingles of an item occur in a text; for fewer words than a shingle, its whole sequence."""
    parts = shingles(item) or {item}
    return all(b" " + part + b" " in b" " + plain + b" " for part in parts)


class Partition:
    """Signatures of items of similar length, and the windows in which to look for them."""

    def __init__(self, longest: int, members: list[int], signatures: np.ndarray):
        self.width = -(-longest * 3 // 2 // STEP) + 1  # of a window, in steps
        self.stride = max(1, (self.width * STEP - longest) // STEP)
        order = np.argsort(signatures, axis=0)
        self.values = np.take_along_axis(signatures, order, axis=0)
        self.members = np.array(members)[order]
        # A table of the values' leading bits turns most windows away at once.
        self.shift = np.uint64(64 - max(12, len(members).bit_length() + 8))
        self.seen = np.zeros((HASHES, 1 << (64 - int(self.shift))), bool)
        for j in range(HASHES):
            self.seen[j, self.values[:, j] >> self.shift] = True

    def candidates(self, j: int, steps: np.ndarray) -> list[tuple[int, int]]:
        """(first shingle of a window, item) where the j-th minimum of both is the same."""
        # The last window is always among them, so that no step is left out.
        starts = np.append(np.arange(0, len(steps) - self.width, self.stride), len(steps) - self.width).clip(0)
        lows = sliding_min(steps, self.width)[starts] if len(steps) > self.width else steps.min(keepdims=True)
        at = np.flatnonzero(self.seen[j, lows >> self.shift])
        left = np.searchsorted(self.values[:, j], lows[at], "left")
        right = np.searchsorted(self.values[:, j], lows[at], "right")
        found = right > left
        return [
            (int(starts[i]) * STEP, int(item))
            for i, a, b in zip(at[found], left[found], right[found])
            for item in self.members[a:b, j]
        ]


class BenchmarkIndex:
    """A searchable block of benchmark items, given as (id, text). Items without words are in no document."""

    def __init__(self, items: list[tuple[int, str | None]], threshold: float = THRESHOLD):
        plain = [(i, plain_words(text)) for i, text in items]
        short = [(i, p) for i, p in plain if p and all_needed(p, threshold)]
        # By number of words: the hash of the first words of each short item, in order, and the items.
        self.short: dict[int, tuple[np.ndarray, list[tuple[int, bytes]]]] = {}
        for words in {min(SHINGLE_WORDS, p.count(b" ") + 1) for _, p in short}:
            own = [(i, p) for i, p in short if min(SHINGLE_WORDS, p.count(b" ") + 1) == words]
            first = np.array([WordTable([p]).runs(words)[0] for _, p in own], np.uint64)
            order = np.argsort(first)
            self.short[words] = first[order], [own[k] for k in order]
        plain = [(i, p) for i, p in plain if p and not all_needed(p, threshold)]
        self.items = [(i, shingles(p)) for i, p in plain]
        hashes = [WordTable([p]).runs(SHINGLE_WORDS) for _, p in plain]
        classes: dict[int, list[int]] = defaultdict(list)
        for k, h in enumerate(hashes):
            classes[int(np.ceil(np.log(len(h)) / np.log(1.5)))].append(k)
        self.partitions = [
            Partition(
                max(len(hashes[k]) for k in members),
                members,
                np.stack([(hashes[k][:, None] * _FACTORS).min(axis=0) for k in members]),
            )
            for _, members in sorted(classes.items())
        ]

    def search(self, texts: list[str | None], threshold: float) -> list[list[tuple[int, float]]]:
        """For each text, the (item id, containment) of the items that it contains."""
        plain = [plain_words(t) for t in texts]
        table = WordTable(plain)
        hashes = table.runs(SHINGLE_WORDS)
        pairs: set[tuple[int, int]] = set()
        if len(hashes) and self.items:
            hashes = np.concatenate((hashes, np.full(-len(hashes) % STEP, hashes[-1])))
            columns = [np.ascontiguousarray(hashes[k::STEP]) for k in range(STEP)]
            for j, factor in enumerate(_FACTORS):
                steps = columns[0] * factor
                for column in columns[1:]:
                    np.minimum(steps, column * factor, out=steps)
                for part in self.partitions:
                    for start, item in part.candidates(j, steps):
                        stop = min(start + part.width * STEP + SHINGLE_WORDS, len(table.owner)) - 1
                        pairs.update((doc, item) for doc in range(table.owner[start], table.owner[stop] + 1))
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        for words, (first, items) in self.short.items():
            runs = table.runs(words)
            left, right = np.searchsorted(first, runs, "left"), np.searchsorted(first, runs, "right")
            at = np.flatnonzero(right > left)
            for doc, k in sorted({(int(table.owner[i]), k) for i in at for k in range(left[i], right[i])}):
                name, item = items[k]
                if holds(plain[doc], item):
                    found[doc].append((name, 1.0))
        wanted = defaultdict(list)
        for doc, item in pairs:
            wanted[doc].append(item)
        for doc, items in wanted.items():
            own = shingles(plain[doc])
            for item in sorted(items):
                name, parts = self.items[item]
                share = len(parts & own) / len(parts)
                if share >= threshold:
                    found[doc].append((name, share))
        return found


def contained_items(index: BenchmarkIndex, text: str = "text", threshold: float = THRESHOLD) -> Column:
    """The benchmark items in each text of a column, as an array of (item_id, containment)."""

    @F.pandas_udf("array<struct<item_id: long, containment: double>>")
    def search(texts: pd.Series) -> pd.Series:
        whole = texts.tolist()
        found = [hits for a, b in in_chunks(whole) for hits in index.search(whole[a:b], threshold)]
        return pd.Series([[{"item_id": i, "containment": c} for i, c in hits] for hits in found])

    return search(F.col(text))


def benchmark_blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS, threshold: float = THRESHOLD):
    """Indexes over the whole benchmark (``item_id``, ``text``), each of about ``size`` items, one after another."""
    blocks = max(1, -(-benchmark.count() // size))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        yield BenchmarkIndex([tuple(r) for r in benchmark.where(block == k).select("item_id", "text").collect()], threshold)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """(document id, item_id, containment) for every benchmark item found in a document.

    Documents without an item give no row; NULL and empty texts contain none.
    Repeated documents and items give a row each.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    found = None
    for index in benchmark_blocks(benchmark, threshold=threshold):
        part = stored(rows.select(id_col, F.inline(contained_items(index, "text_", threshold))), "contamination")
        found = part if found is None else found.unionByName(part)
    return found


def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, that contain no benchmark item."""
    for number, index in enumerate(benchmark_blocks(benchmark)):
        docs = (stored(docs, "uncontaminated") if number else docs).where(F.size(contained_items(index, text_col)) == 0)
    return docs


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the share of each item that is there."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return contaminated_documents(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
