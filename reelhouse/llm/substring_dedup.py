"""Remove passages of words that occur earlier in the corpus, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words of a document. A window's minimiser is the least
hash of the short word runs in it, so equal windows have equal minimisers, and
consecutive windows often share theirs. Such a stretch of windows travels as one packed
string to the bucket of its minimiser. Sorting a bucket's windows brings equal ones
together, and all but the earliest are repeats.

Windows that already repeat within the documents that a task reads together are marked
there and don't travel, so a passage or document with very many copies reaches its
buckets about once for every task.

A line that very many documents hold among words of their own would fill one bucket without end. The
text bound for each bucket is therefore measured first. The windows of a bucket above ``BUCKET_LIMIT`` travel
as 128-bit hashes, dealt by these over as many parts as the bucket needs, where equal windows still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import WORD_FACTORS, WordTable, canonical, in_chunks, sliding_min

WINDOW = 20

#: Words in the runs from which minimisers are chosen.
RUN = 4

#: Characters of text for each bucket. The packed strings overlap, so a bucket holds about three times as many.
BUCKET_CHARS = 1_000_000

#: Characters of packed strings above which a bucket is split into parts of about this size.
BUCKET_LIMIT = 10_000_000

#: Characters of text in which a task looks for repeats at once.
CHUNK_CHARS = 3_000_000

#: Word positions of one document that repeat: [start, stop).
SPANS = "id long, tag long, start int, stop int"


def window_hashes(table: WordTable, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each window that starts at words ``at``."""
    return tuple(table.runs(window, factor)[at] for factor in WORD_FACTORS)


def repeats(high: np.ndarray, low: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows, given by their hashes, equal one with a lower ``place``.

    ``place`` tells the order of windows in the corpus. The first of equal windows must have the lowest place.
    """
    order = np.argsort(high, kind="stable")
    if np.any((high[order][1:] == high[order][:-1]) & (low[order][1:] != low[order][:-1])):
        order = np.lexsort((np.arange(len(high)), low, high))
    high, low, ranked = high[order], low[order], place[order]
    new = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))[: len(high)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(high)), 0))
    out = np.zeros(len(high), bool)
    out[order] = ranked > ranked[first]
    return out


def stretches(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of rows, cut where any of the arrays (one value between two rows) is true."""
    cut = np.flatnonzero(np.logical_or.reduce(breaks))
    return np.concatenate(([0], cut + 1)), np.concatenate((cut, [len(breaks[0])]))


def merged_spans(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Columns of ``SPANS`` that cover the windows which start at words ``starts`` (ascending in each document)."""
    if not len(starts):
        return {"id": ids[:0], "tag": tags[:0], "start": starts[:0].astype(np.int32), "stop": starts[:0].astype(np.int32)}
    a, b = stretches(ids[1:] != ids[:-1], tags[1:] != tags[:-1], np.diff(starts) != 1)
    return {
        "id": ids[a], "tag": tags[a], "start": starts[a].astype(np.int32), "stop": (starts[b] + window).astype(np.int32)
    }


def minimisers(table: WordTable, window: int) -> np.ndarray:
    """The least hash of the short runs in the window from each word on."""
    return sliding_min(table.runs(RUN), window - RUN + 1)


def bucket_chars(texts: list[bytes], buckets: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets to which some texts send strings, and about how many characters each gets. Copies count once."""
    table = WordTable(texts)
    at = table.whole(window)
    if not len(at):
        return at, at
    least = minimisers(table, window)[at]
    a, b = stretches(np.diff(at) != 1, least[1:] != least[:-1])
    _, once = np.unique(table.runs(window)[at[a]], return_index=True)
    a, b = a[once], b[once]
    found, where = np.unique((least[a] % np.uint64(buckets)).astype(np.int64), return_inverse=True)
    return found, np.bincount(where, table.ends[at[b] + window - 1] - table.starts[at[a]]).astype(np.int64)


def parts_of(bucket: np.ndarray, split: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Into how many parts each bucket is split, by ``split``: buckets in ascending order and their parts."""
    known, parts = split
    if not len(known):
        return np.ones(len(bucket), np.int64)
    at = np.minimum(np.searchsorted(known, bucket), len(known) - 1)
    return np.where(known[at] == bucket, parts[at], 1)


def by_value(values: np.ndarray) -> list[np.ndarray]:
    """Positions of each distinct value, ascending."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(values) else []


def pack_windows(
    ids: np.ndarray, tags: np.ndarray, texts: list[bytes], buckets: int, split: tuple[np.ndarray, np.ndarray], window: int
):
    """Split the windows of some documents into repeats among them and what the buckets get.

    Yields (bucket, packed strings, packed places, packed spans). The first row has the spans of the
    repeats; it goes to the first bucket if there is nothing else to send. Parts of split buckets get
    hashes among the places instead of strings, and are numbered from ``buckets`` on.
    """
    order = np.lexsort((tags, ids))
    ids, tags, texts = ids[order], tags[order], [texts[i] for i in order]
    table = WordTable(texts)
    at = table.whole(window)
    if not len(at):
        return
    # Equal rows are one document: their windows have the same places, and none is earlier.
    same = np.concatenate(([False], (ids[1:] == ids[:-1]) & (tags[1:] == tags[:-1])))
    model = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
    owner, start = table.owner[at], at - table.first[table.owner[at]]
    high, low = window_hashes(table, at, window)
    repeated = repeats(high, low, table.first[model[owner]] + start)
    spans = merged_spans(ids[owner[repeated]], tags[owner[repeated]], start[repeated], window)
    pack = zstandard.ZstdCompressor(level=3).compress
    spans = pack(np.concatenate([x.astype(np.int64) for x in spans.values()]).tobytes())
    if repeated.all():
        yield 0, None, None, spans
        return

    least = minimisers(table, window)[at]
    bucket = (least % np.uint64(buckets)).astype(np.int64)
    parts = parts_of(bucket, split)

    dealt = np.flatnonzero(~repeated & (parts > 1))
    part = bucket[dealt] + buckets * (1 + (high[dealt] % parts[dealt].astype(np.uint64)).astype(np.int64))
    for group in by_value(part):
        rows = dealt[group]
        docs = owner[rows]
        places = [np.diff(ids[docs], prepend=0), tags[docs], start[rows], high[rows].view(np.int64), low[rows].view(np.int64)]
        yield int(part[group[0]]), None, pack(np.concatenate(places).tobytes()), spans
        spans = None

    sent = np.flatnonzero(~repeated & (parts == 1))
    if not len(sent):
        return
    a, b = (sent[x] for x in stretches(np.diff(at[sent]) != 1, np.diff(least[sent]) != 0))
    for group in by_value(bucket[a]):
        first, last = a[group], b[group]
        strings = b"\n".join(
            table.buffer[i:j] for i, j in zip(table.starts[at[first]], table.ends[at[last] + window - 1])
        )
        docs = owner[first]
        places = [np.diff(ids[docs], prepend=0), tags[docs], start[first].astype(np.int64)]
        yield int(bucket[first[0]]), pack(strings), pack(np.concatenate(places).tobytes()), spans
        spans = None


def _unpack(places: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(places), np.int64).reshape(columns, -1)


def bucket_spans(strings: list[bytes], places: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Columns of ``SPANS`` for the windows of one bucket that equal an earlier one."""
    unpacked = [_unpack(p, 3) for p in places]
    ids = np.concatenate([np.cumsum(p[0]) for p in unpacked])
    tags, starts = (np.concatenate([p[k] for p in unpacked]) for k in (1, 2))
    texts = [t for s in strings for t in zstandard.ZstdDecompressor().decompress(s).split(b"\n")]
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts = ids[order], tags[order], starts[order]
    table = WordTable([texts[i] for i in order])
    at = table.whole(window)
    owner = table.owner[at]
    start = starts[owner] + at - table.first[owner]
    # A document's place is the number of words before it in the bucket, so that places
    # ascend; a stretch's windows follow from where it starts in its document.
    new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])))
    span = int(starts.max()) + len(table.owner) + 1
    repeated = repeats(*window_hashes(table, at, window), np.cumsum(new)[owner] * span + start)
    owner, start = owner[repeated], start[repeated]
    order = np.lexsort((start, tags[owner], ids[owner]))
    return merged_spans(ids[owner][order], tags[owner][order], start[order], window)


def part_spans(places: list[bytes], window: int) -> dict[str, np.ndarray]:
    """Columns of ``SPANS`` for the hashed windows of one part of a split bucket that equal an earlier one."""
    unpacked = [_unpack(p, 5) for p in places]
    ids = np.concatenate([np.cumsum(p[0]) for p in unpacked])
    tags, starts, high, low = (np.concatenate([p[k] for p in unpacked]) for k in range(1, 5))
    order = np.lexsort((starts, tags, ids))
    ids, tags, starts, high, low = (x[order] for x in (ids, tags, starts, high, low))
    # Equal rows of the table are one document, so their windows share a place.
    new = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]) | (starts[1:] != starts[:-1])
    repeated = repeats(high, low, np.concatenate(([0], np.cumsum(new))))
    return merged_spans(ids[repeated], tags[repeated], starts[repeated], window)


def _measure(buckets: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in in_chunks(texts, CHUNK_CHARS):
                found = bucket_chars([canonical(t) for t in texts[a:b]], buckets, window)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["bucket", "chars"])

    return run


def split_buckets(rows: DataFrame, buckets: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that would get more than ``BUCKET_LIMIT`` characters, ascending, and into how many parts to split each.

    There are at most as many as the packed strings hold times that limit.
    """
    sizes = rows.select("text").mapInArrow(_measure(buckets, window), "bucket long, chars long").groupBy("bucket")
    large = sizes.agg(F.sum("chars").alias("chars")).where(F.col("chars") > BUCKET_LIMIT).toPandas().sort_values("bucket")
    return large["bucket"].to_numpy(np.int64), 1 + large["chars"].to_numpy(np.int64) // BUCKET_LIMIT


def _pack(
    buckets: int, split: tuple[np.ndarray, np.ndarray], window: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts = batch.column(2).to_pylist()
            for a, b in in_chunks(texts, CHUNK_CHARS):
                plain = [canonical(t) for t in texts[a:b]]
                packed = list(pack_windows(ids[a:b], tags[a:b], plain, buckets, split, window))
                if packed:
                    bucket, *blobs = zip(*packed)
                    columns = [pa.array(bucket, pa.int64()), *(pa.array(b, pa.binary()) for b in blobs)]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "strings", "places", "spans"])

    return run


def packed_windows(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(bucket, strings, places, spans): what each task sends to the buckets, as ``pack_windows`` gives it."""
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // BUCKET_CHARS
    packing = _pack(buckets, split_buckets(rows, buckets, window), window)
    return rows.mapInArrow(packing, "bucket long, strings binary, places binary, spans binary")


def repeated_spans(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(id, tag, spans) for documents, given as long ``id``, long ``tag`` and ``text``, with repeated windows.

    ``spans`` lists word positions [start, stop) covered by windows whose words also start earlier: in
    a document with a smaller (id, tag), or earlier in the same one.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [dict(zip(("id", "tag", "start", "stop"), _unpack(s, 4))) for s in group["spans"] if s is not None]
        sent = group[group["places"].notna()]
        if len(sent) and sent["strings"].isna().all():
            found.append(part_spans(sent["places"].tolist(), window))
        elif len(sent):
            found.append(bucket_spans(sent["strings"].tolist(), sent["places"].tolist(), window))
        return pd.concat([pd.DataFrame(f) for f in found])

    found = packed_windows(rows, window).groupBy("bucket").applyInPandas(compare, SPANS)
    return found.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def kept_words(plain: bytes, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Number of words of a canonical text, number of words in the spans, and the other words joined by one space."""
    words = plain.split(b" ") if plain else []
    if spans is None or not len(spans):
        return len(words), 0, plain
    edge = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        edge[span["start"]] += 1
        edge[span["stop"]] -= 1
    kept = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    return len(words), len(words) - len(kept), b" ".join(words[i] for i in kept)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, digest: bool = False) -> DataFrame:
    """(document id, n_words, n_removed, kept): each text without the words of repeated windows.

    A window is repeated if its words also start earlier: in a document with a smaller id, or
    earlier in the same document. ``kept`` has the other words joined by one space, or
    with ``digest`` their SHA-256 in hexadecimal. NULL texts have no words. Rows that are equal in id and text
    count as one document and keep a row each; a NULL id comes before all others. Other columns are not read.
    """
    rows = docs.select(
        F.col(id_col).alias("own"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce(F.crc32(text_col), F.lit(-1)).alias("tag"),
        F.col(text_col).alias("text"),
    )
    spans = repeated_spans(rows.select("id", "tag", "text"), window)

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pd.Series([compress(canonical(t)) for t in texts])

    # Texts travel to their spans packed, at less than half their size.
    packed = rows.select("own", "id", "tag", pack("text").alias("text"))
    marked = packed.join(spans, ["id", "tag"], "left").select("own", "text", "spans")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        unpack, kept = zstandard.ZstdDecompressor().decompress, []
        for text, where in zip(texts, spans):
            n, removed, rest = kept_words(unpack(text), where)
            kept.append((n, removed, hashlib.sha256(rest).hexdigest() if digest else rest.decode("utf-8")))
        return pd.DataFrame(kept, columns=["n_words", "n_removed", "kept"])

    return marked.select(F.col("own").alias(id_col), keep("text", "spans").alias("kept")).select(id_col, "kept.*")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
