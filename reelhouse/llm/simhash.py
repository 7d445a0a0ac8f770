"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A 64-bit fingerprint is the bitwise majority of its text's shingle hashes.
Two fingerprints link when few of their bits differ. To find all links
without comparing all pairs, each fingerprint's two 32-bit halves are sent to
anchors, the code words of a covering code, and only fingerprints that meet at
an anchor are compared.

The code of a half is the perfect (31, 26) Hamming code with one free bit
added. Every 32-bit word lies within one bit of a code word. If two
fingerprints differ in at most three bits, one of their halves differs in at
most one; the code word nearest to the first half is then within two bits of
the second. So sending every half to all code words within two bits (the
covering radius plus the half's threshold; 17 at most) makes every such pair meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import stored
from reelhouse.operators.graph import connected_components

#: The most bits in which fingerprints that link may differ: the anchors cover no more.
MAX_BITS = 3

_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit b is 1 if it is 1 in over half of the shingles' XXH64 hashes.

    A to Z count as lower case. A text of fewer words than a shingle is one
    shingle; a text without words (or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_UPPER_TO_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    ends = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(F.col(text))


def _anchor_flips() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome of the Hamming code, the bit patterns of weight two or
    less that lead from a half with that syndrome to a code word, padded with
    the first of them; and how many there are."""
    free = 1 << 31
    table, sizes = np.zeros((32, 17), np.uint64), np.zeros(32, np.int64)
    for syndrome in range(32):
        if syndrome:
            one = 1 << (syndrome - 1)
            pairs = [(1 << (i - 1)) | (1 << ((i ^ syndrome) - 1)) for i in range(1, 32) if i < i ^ syndrome]
            flips = [one, one | free, *pairs]
        else:
            flips = [0, free]
        table[syndrome], sizes[syndrome] = flips[0], len(flips)
        table[syndrome, : len(flips)] = flips
    return table, sizes


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (anchor, position of the fingerprint) for unsigned 64-bit fingerprints."""
    flips, sizes = _anchor_flips()
    found = []
    for half in (0, 1):
        bits = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        syndrome = np.zeros(len(prints), np.int64)
        for k in range(5):
            mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
            syndrome |= (np.bitwise_count(bits & np.uint64(mask)).astype(np.int64) & 1) << k
        used = np.arange(17) < sizes[syndrome][:, None]
        codes = (bits[:, None] ^ flips[syndrome]) | np.uint64(half << 32)
        found.append((codes[used].astype(np.int64), np.nonzero(used)[0]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        anchor, at = anchors(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[at])], ["anchor", "print"])


def linked_pairs(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` in each group do.

    ``groups`` is sorted. Small groups are compared pair by pair; in a large
    one each fingerprint is reached once, from the first found near it, so a
    group of n gives n - 1 links at most.
    """
    left, right = [], []
    cuts = np.flatnonzero(np.diff(groups)) + 1
    starts, stops = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(groups)]))
    size = np.repeat(stops - starts, stops - starts)
    small = 16
    for step in range(1, small):
        at = np.flatnonzero((groups[step:] == groups[:-step]) & (size[step:] <= small))
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + step])
    for start, stop in zip(starts[stops - starts > small], stops[stops - starts > small]):
        rest = prints[start:stop]
        frontier: list = []
        while len(rest):
            if not frontier:
                frontier, rest = [rest[0]], rest[1:]
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            found, rest = rest[near], rest[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            frontier.extend(found)
    return np.concatenate(left), np.concatenate(right)


def _compare(max_bits: int):
    """Compare the fingerprints of each anchor; rows come sorted by anchor."""

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = linked_pairs(prints.view(np.uint64), groups, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last anchor's rows so far
        for batch in batches:
            if not batch.num_rows:
                continue
            group, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            last = np.searchsorted(group, group[-1])
            if held and held[0][0][0] != group[-1] or not held:
                yield links(*(np.concatenate(x) for x in zip(*held, (group[:last], prints[:last]))))
                held = []
            held.append((group[last:], prints[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_duplicate_classes(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(print, class) for every distinct value of the long column ``print``.

    Fingerprints are in one class if a chain of links of at most ``max_bits``
    differing bits joins them. Copies of a fingerprint are merged before the
    comparison, so a group of equal texts costs as much as one text.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is {max_bits}; the anchors cover 0 to {MAX_BITS}")
    distinct = stored(prints.select("print").where("print IS NOT NULL").distinct(), "fingerprints")
    met = distinct.mapInArrow(_to_anchors, "anchor long, print long")
    links = (
        met.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_bits), "src long, dst long")
        .distinct()
    )
    classes = connected_components(links)
    return distinct.join(classes, distinct.print == classes.node, "left").select(
        "print", F.coalesce("component", "print").alias("class")
    )


def named_classes(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(id, print) of every document, and (print, class, component_id) of every fingerprint."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(rows.select("id", fingerprint("text", shingle_words).alias("print")), "simhash")
    classes = stored(near_duplicate_classes(rows, max_bits), "simhash-classes")
    lowest = rows.groupBy("print").agg(F.min("id").alias("low")).join(classes, "print")
    names = lowest.groupBy("class").agg(F.min("low").alias("component_id"))
    return rows, classes.join(names, "class").select("print", "class", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among the documents that a chain of
    near-equal fingerprints reaches, the document included. NULL and empty
    texts have fingerprint 0 and link like any other. Rows with equal or NULL
    ids each keep their row; a NULL id names no component. Other columns of
    ``docs`` are not read.
    """
    rows, named = named_classes(docs, id_col, text_col, shingle_words, max_bits)
    return rows.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents, all columns kept, without near-duplicates.

    Of each group the document with the smallest id stays, once if its row is
    repeated. If no document of a group has an id, any one of them stays.
    """
    rows, named = named_classes(docs, id_col, text_col, shingle_words, max_bits)
    first = named.where("component_id IS NOT NULL").select(F.col("component_id").alias(id_col)).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    if rows.where("id IS NULL").isEmpty():
        return kept
    # A whole row travels as one column, so that no name in it can clash.
    nameless = docs.where(F.col(id_col).isNull()).select(fingerprint(text_col, shingle_words).alias("print"), F.struct("*").alias("doc"))
    nameless = nameless.join(named.where("component_id IS NULL"), "print").groupBy("class").agg(F.any_value("doc").alias("doc"))
    return kept.unionByName(nameless.select("doc.*"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
