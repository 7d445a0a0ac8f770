"""Link documents whose sets of word shingles are alike, by a join in the metric space of Jaccard distances.

1. Candidates. Two linked sets share many of the shingles with their lowest hashes. A set that shares too few of these
   with other sets has no partner and is left out. The shingles of the others are counted, and each set is tied to others only
   by its rarest shingles, as many as a linked set can't avoid. Sets tied directly or through others form a region. No link
   leaves its region, and passages that many texts quote tie nothing together.
2. Pivots. A region too large for one task is measured against some of its sets, the pivots. Each set joins the Voronoi
   region of its nearest pivot, and by the triangle inequality also every region near enough to hold a partner.
   Sets far from all pivots form a region of their own. The new regions are treated alike, until all are small or linked
   throughout. Where pivots can't part a region, as its sets are about equally far from each other, it is compared in blocks.
3. Small regions are joined exactly, each in one task. There too, distances to a pivot tell which sets need no comparison.

Equal sets are one set in all steps, so copies cost nothing. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.skew import spread_join
from reelhouse.llm.words import WordTable, canonical, in_chunks, mix, stored
from reelhouse.operators.graph import connected_components

SHINGLE_WORDS = 5
PERCENT = 80

#: Shingles of a region that one task may hold.
REGION_SHINGLES = 300_000

#: Sets of a region against which the others are measured at once.
PIVOTS = 256

#: Sets with fewer shingles count as this many, so that a task never holds too many sets.
LEAST_WEIGHT = 100

#: Sets nearer than this to a pivot belong to its region; the others lie far from all pivots.
REACH = 0.6

_UPPER_TO_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def plain(text: str | None) -> bytes:
    """A text's words joined by one space, A to Z in lower case."""
    return canonical(text).translate(_UPPER_TO_LOWER)


class ShingleSets:
    """The distinct shingles of several texts: set i has ``hashes[starts[i]:ends[i]]``, in ascending order.

    A text with fewer words than a shingle has one shingle, its whole sequence of words.
    """

    def __init__(self, texts: list[bytes], words: int = SHINGLE_WORDS):
        table = WordTable(texts)
        at = table.whole(words)
        hashes, owner = [table.runs(words)[at]], [table.owner[at]]
        for length in range(1, words):
            short = np.flatnonzero(table.counts == length)
            if len(short):
                hashes.append(table.runs(length)[table.first[short]])
                owner.append(short)
        hashes, owner = np.concatenate(hashes), np.concatenate(owner)
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        self.hashes, self.owner = hashes[new], owner[new]
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def digests(self) -> np.ndarray:
        """A 64-bit hash of each set."""
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
        return mix(sums[self.ends] - sums[self.starts] + self.sizes.astype(np.uint64)).view(np.int64)


class SetIndex:
    """Counts what a set shares with each of several others."""

    def __init__(self, hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.sizes = hashes[order], owner[order], sizes

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        start = np.searchsorted(self.hashes, hashes, "left")
        length = np.searchsorted(self.hashes, hashes, "right") - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(self.owner[at], minlength=len(self.sizes))

    def measure(self, hashes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Which sets link with this one, and their Jaccard distances from it."""
        both = self.shared(hashes)
        either = self.sizes + len(hashes) - both
        return 100 * both >= percent * either, 1 - both / either


# --- candidates ---------------------------------------------------------------------


def least_shared(size, percent: int):
    """How many of their lowest shingles two linked sets share at least, for a set of this size: a fifth, less for a smaller partner."""
    return -(-(-(-size * percent // 100)) // 5)


def lowest(sets: ShingleSets, percent: int) -> np.ndarray:
    """Positions of the shingles that each set must be compared by.

    Sets that share ``o`` shingles have the first k of them among their lowest size - o + k.
    """
    size = sets.sizes
    count = size - -(-size * percent // 100) + -(-size // 5)
    rank = np.arange(len(sets.hashes)) - sets.starts[sets.owner]
    return np.flatnonzero(rank < count[sets.owner])


def _offer(percent: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each set's lowest shingles on their way to meet equal ones.

    Shingles that several sets of one task share are counted there (rows with ``done``, the number a set shares), and travel
    once, as ``known``. So a very common passage reaches its meeting place about once for every task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in in_chunks(texts, 2_000_000):
                sets = ShingleSets([plain(t) for t in texts[a:b]], words)
                keys = sets.digests()
                first = np.zeros(len(keys), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                at = lowest(sets, percent)
                at = at[first[sets.owner[at]]]
                token, key = sets.hashes[at].view(np.int64), keys[sets.owner[at]]
                order = np.lexsort((key, token))
                token, key = token[order], key[order]
                new = np.ones(len(token), bool)
                new[1:] = token[1:] != token[:-1]
                group = np.cumsum(new) - 1
                several = (np.bincount(group) if len(group) else group)[group] > 1
                names, shared = np.unique(key[several], return_counts=True)
                counted = np.arange(new.sum() + len(names)) >= new.sum()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((token[new], names))),
                        pa.array(np.concatenate((key[new], names))),
                        pa.array(np.concatenate((np.zeros(new.sum(), np.int64), shared)), mask=~counted),
                        pa.array(np.concatenate((several[new], np.zeros(len(names), bool)))),
                    ],
                    ["token", "key", "done", "known"],
                )

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, shared) for sets that meet another at a shingle; rows come sorted by shingle and set."""

    def settle(token, key, known):
        if not len(token):
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(key)], ["key", "shared"])
        new = np.ones(len(token), bool)
        new[1:] = token[1:] != token[:-1]
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(token)) - 1
        several = (key[starts] != key[ends])[np.cumsum(new) - 1]
        # A known shingle has been counted where it came from.
        names, shared = np.unique(key[several & (known == 0)], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(shared.astype(np.int64))], ["key", "shared"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        done = batch.filter(batch.column(2).is_valid())
        yield pa.RecordBatch.from_arrays([done.column(1), done.column(2)], ["key", "shared"])
        open_ = batch.filter(batch.column(2).is_null())
        if not open_.num_rows:
            continue
        columns = (open_.column(0), open_.column(1), open_.column(3).cast(pa.int64()))
        rows = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, columns)]
        last = np.searchsorted(rows[0], rows[0][-1])
        yield settle(*(r[:last] for r in rows))
        held = [r[last:] for r in rows]
    yield settle(*held)


def able_sets(texts: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """The ``key`` of each set that may have a partner. ``texts`` has one column; ``sets`` has ``key`` and ``size``."""
    offered = texts.mapInArrow(_offer(percent, words), "token long, key long, done long, known boolean")
    met = offered.repartition("token").sortWithinPartitions("token", "key").mapInArrow(_meet, "key long, shared long")
    shared = met.groupBy("key").agg(F.sum("shared").alias("shared")).join(sets, "key")
    # Whole-number form of least_shared.
    enough = F.ceil(F.ceil(F.col("size") * percent / 100) / 5)
    return stored(shared.where(F.col("shared") >= enough).select("key"), "able-sets")


def candidate_regions(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """(region, key) of sets that may have a partner, from each ``key``'s ``size`` and packed ``text``.

    Of the shingles that linked sets share, the first one in any common order is among the first size - o + 1 of each,
    where ``o`` is the least number that a set of this size shares. With the rarest first, few sets meet there.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, size, lines = batch.column(0).to_numpy(), batch.column(1).to_numpy(), unpacked(batch.column(2).to_pylist())
            for a, b in in_chunks(lines, 2_000_000):
                sets = ShingleSets(lines[a:b], words)
                columns = keys[a:b][sets.owner], size[a:b][sets.owner], sets.hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "token"])

    rows = stored(texts.select("key", "size", "text").mapInArrow(shingles, "key long, size long, token long"), "set-shingles")
    common = stored(rows.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "common-shingles")
    own = Window.partitionBy("key")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("sets", "token"))
    first = spread_join(rows, common, "token").select("key", "token", "size", place.alias("place"))
    first = first.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    first = stored(first.select("key", "token"), "rarest-shingles")
    ties = spread_join(first, stored(first.groupBy("token").agg(F.min("key").alias("low")), "tied-sets"), "token")
    found = connected_components(ties.select(F.col("key").alias("src"), F.col("low").alias("dst")))
    return stored(found.select(F.col("component").alias("region"), F.col("node").alias("key")), "regions")


# --- pivots and regions ---------------------------------------------------------------


def unpacked(blobs) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(b) for b in blobs]


def region_links(sets: ShingleSets, start: int, stop: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets ``start`` to ``stop`` that join the same ones as all their links do.

    A set linked with ``at`` is no further from the pivot than ``at`` and one link, and no nearer than their difference.
    """
    span = slice(sets.starts[start], sets.ends[stop - 1])
    index = SetIndex(sets.hashes[span], sets.owner[span] - start, sets.sizes[start:stop])
    reach = 1 - percent / 100 + 1e-9
    open_ = np.ones(stop - start, bool)
    for pivot in range(stop - start):
        if not open_[pivot]:
            continue
        open_[pivot] = False
        frontier, away = [pivot], None
        while frontier:
            at = frontier.pop()
            if away is not None and not np.any(open_ & (np.abs(away - away[at]) <= reach)):
                continue
            near, distance = index.measure(sets.hashes[sets.starts[start + at] : sets.ends[start + at]], percent)
            away = distance if away is None else away
            found = np.flatnonzero(near & open_)
            open_[found] = False
            yield from ((start + at, start + int(f)) for f in found)
            frontier.extend(found.tolist())


def join_regions(members: DataFrame, total: int, percent: int, words: int, limit: int) -> DataFrame:
    """(src, dst) links inside small regions, given as (region, key, text)."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["region", "key"])
        sets, keys, region = ShingleSets(unpacked(rows["text"]), words), rows["key"].to_numpy(), rows["region"].to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(region)) + 1, [len(region)]))
        found = [link for a, b in zip(cuts[:-1], cuts[1:]) for link in region_links(sets, a, b, percent)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"src": keys[ends[:, 0]], "dst": keys[ends[:, 1]]})

    place = F.pmod(F.xxhash64("region"), F.lit(1 + total // limit)).alias("place")
    return members.select("region", "key", "text", place).groupBy("place").applyInPandas(join, "src long, dst long")


def centres(between: np.ndarray, reach: float) -> np.ndarray:
    """A number for each pivot; pivots within ``reach`` of each other, directly or through others, share one."""
    own = np.arange(len(between))
    while True:
        lowest_ = np.where(between <= reach, own[None, :], len(own)).min(axis=1)
        if np.array_equal(lowest_, own):
            return own
        own = lowest_


def overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """How many shingles each set of ``left`` (rows) shares with each of ``right`` (columns)."""
    distinct, code, times = np.unique(right.hashes, return_inverse=True, return_counts=True)
    at = np.searchsorted(distinct, left.hashes).clip(max=len(distinct) - 1)
    met = distinct[at] == left.hashes
    rows, at = left.owner[met], at[met]
    # Shingles of many sets are counted by a matrix product, the others one by one.
    common = times >= 8
    column = np.cumsum(common) - 1
    out = np.zeros((len(left.sizes), len(right.sizes)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        here, there = common[at] & (column[at] // 4096 == start // 4096), common[code] & (column[code] // 4096 == start // 4096)
        a, b = (np.zeros((n, 4096), np.float32) for n in out.shape)
        a[rows[here], column[at[here]] - start] = 1
        b[right.owner[there], column[code[there]] - start] = 1
        out += a @ b.T
    rows, at = rows[~common[at]], at[~common[at]]
    owner = right.owner[np.argsort(code, kind="stable")]
    first, length = (np.cumsum(times) - times)[at], times[at]
    each = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    pairs = np.bincount(np.repeat(rows, length) * out.shape[1] + owner[each], minlength=out.size)
    return out + pairs.reshape(out.shape)


def distances(left: ShingleSets, right: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets of ``left`` and ``right`` link, and their Jaccard distances."""
    both = overlaps(left, right).astype(np.float64)
    either = left.sizes[:, None] + right.sizes - both
    return 100 * both >= percent * either, 1 - both / either


def measured(members: pd.DataFrame, pivots: pd.DataFrame, percent: int, words: int, split: bool) -> pd.DataFrame:
    """Links of some members of a region with its pivots (enough to join what all links join).

    With ``split`` also the smaller regions in which the members' other partners may be. Rows are (key, other, region): a link
    if ``other`` is set, else a place in a new region.
    """
    out: list[tuple] = []
    if len(members) and len(pivots):
        pivots = pivots.sort_values("key")
        own, keys = ShingleSets(unpacked(pivots["text"]), words), pivots["key"].to_numpy()
        names = members["key"].to_numpy()
        near, away = distances(ShingleSets(unpacked(members["text"]), words), own, percent)
        joined = np.arange(len(keys))  # pivots with one number are linked by the links given so far
        for name, row in zip(names, near):
            groups, first = np.unique(joined[row], return_index=True)
            out += [(name, other, None) for other in keys[row][first]]
            if len(groups) > 1:
                joined[np.isin(joined, groups)] = groups[0]
        if split:
            rest = ~np.isin(names, keys)  # all links of a pivot are known now
            out += voronoi(names[rest], away[rest], keys, distances(own, own, percent)[1], int(members["region"].iloc[0]), 1 - percent / 100)
    # Numbers beside None would turn into floats and lose digits.
    columns = zip(*out) if out else ([], [], [])
    return pd.DataFrame({name: pd.array(list(c), "Int64") for name, c in zip(("key", "other", "region"), columns)})


def voronoi(names: np.ndarray, away: np.ndarray, keys: np.ndarray, between: np.ndarray, region: int, link: float) -> list[tuple]:
    """(key, None, new region) for sets with distances ``away`` from the pivots ``keys``; linked sets share a new region."""
    # Pivots whose surroundings overlap share a region, so that few sets belong to several.
    centre, at = np.unique(centres(between, REACH + link), return_inverse=True)
    regions = pd.util.hash_array(np.append(keys[centre], keys[0]) ^ np.int64(region)).view(np.int64)
    regions[-1] ^= 1  # of the sets far from all pivots
    to = np.stack([away[:, at == c].min(axis=1) for c in range(len(centre))], axis=1)
    least = to.min(axis=1)
    within = (to <= np.minimum(least + 2 * link, REACH + link)[:, None] + 1e-9) & (least <= REACH)[:, None]
    places = np.column_stack((within, least > REACH - link - 1e-9))
    return [(names[i], None, regions[c]) for i, c in np.argwhere(places)]


def compare_regions(members: DataFrame, regions: DataFrame, pivots: DataFrame, percent: int, words: int, split: bool) -> DataFrame:
    """Measure all ``members`` (region, key, text) of some ``regions`` (region, parts, blocks) against their ``pivots``
    (region, key, block); each task takes a part of a region's members and a block of its pivots."""
    rows = members.join(regions, "region")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.join(pivots, ["region", "key"]).withColumn("part", every("parts"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).withColumn("block", every("blocks"))
    columns, cells = ["region", "part", "block", "key", "text"], ["region", "part", "block"]
    # Both sides stem from the same rows; new names for one side's columns tell them apart.
    asked = asked.select(*(F.col(c).alias(c) for c in columns))
    return dealt.select(*columns).groupBy(cells).cogroup(asked.groupBy(cells)).applyInPandas(
        lambda a, b: measured(a, b, percent, words, split), "key long, other long, region long"
    )


def similarity_links(regions: DataFrame, texts: DataFrame, percent: int, words: int, limit: int) -> DataFrame:
    """(src, dst) links that join the same sets as all links do. ``texts`` has each ``key``'s packed ``text`` and ``size``."""
    links = texts.select(F.col("key").alias("src"), F.col("key").alias("dst")).limit(0)
    labels, regions = links.toDF("node", "component"), regions.withColumn("before", F.lit(None).cast("long"))
    weight = F.greatest("size", F.lit(LEAST_WEIGHT))
    while True:
        own = regions.join(texts.select("key", weight.alias("size")), "key").join(labels, F.col("key") == F.col("node"), "left")
        own = stored(own.select("region", "key", "size", "before", F.coalesce("component", "key").alias("label")), "region-sets")
        # Most of a region may be linked already; only the sets outside this part need more comparisons.
        main = own.groupBy("region", "label").count().groupBy("region").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
        own = stored(own.join(main, "region").withColumn("outside", F.col("label") != F.col("main")), "region-labels")
        sizes = own.groupBy("region").agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.max("before").alias("before"),
            F.sum(F.when(F.col("outside"), F.col("size"))).alias("outside"),
        )
        sizes = stored(sizes.where("outside > 0"), "region-sizes")
        members = stored(own.join(sizes.select("region"), "region", "left_semi").select("region", "key").join(texts, "key"), "region-members")

        small = sizes.where(F.col("size") <= limit)
        total = small.agg(F.sum("size")).first()[0] or 0
        found = join_regions(members.join(small.select("region"), "region", "left_semi"), total, percent, words, limit)

        # Where pivots have not parted a region, its sets are about equally far from each other: compare them block by block.
        count = lambda c: F.ceil(F.col(c) / limit).cast("int")
        large = sizes.where(F.col("size") > limit).withColumn("dense", F.coalesce(2 * F.col("n") > F.col("before"), F.lit(False)))
        dense = large.where("dense").select("region", count("size").alias("parts"), count("outside").alias("blocks"))
        outside = own.where("outside").join(dense, "region")
        outside = outside.select("region", "key", F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int").alias("block"))
        compared = compare_regions(members, dense, outside, percent, words, split=False)
        found = found.unionByName(compared.select(F.col("key").alias("src"), F.col("other").alias("dst")))

        wide = stored(large.where("NOT dense").select("region", count("size").alias("parts"), F.lit(1).alias("blocks"), "n"), "wide-regions")
        if wide.isEmpty():
            return links.unionByName(found)
        order = Window.partitionBy("region").orderBy(F.desc("outside"), F.xxhash64("key"), "key")
        pivots = own.join(wide.select("region"), "region", "left_semi").withColumn("rank", F.row_number().over(order))
        pivots = pivots.where(F.col("rank") <= PIVOTS).select("region", "key", F.lit(0).alias("block"))
        # A new region's number of sets is compared with that of the largest region before it.
        split = stored(compare_regions(members, wide.drop("n"), pivots, percent, words, split=True), "voronoi")
        largest = wide.agg(F.max("n")).first()[0]
        found = found.unionByName(split.where("other IS NOT NULL").select(F.col("key").alias("src"), F.col("other").alias("dst")))
        links = stored(links.unionByName(found), "links")
        labels = stored(connected_components(links), "link-labels")
        regions = split.where("region IS NOT NULL").select("region", "key", F.lit(largest).alias("before"))


def similar_documents(
    docs: DataFrame,
    percent: int = PERCENT,
    words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_shingles: int = REGION_SHINGLES,
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more; A to Z
    count as lower case. ``component_id`` is the smallest id that links reach, the document's own included. Texts without
    words have no shingles and link with nothing. Repeated rows keep a row each, and a NULL id names no component.
    Other columns are not read.
    """

    @F.pandas_udf("key long, size long, text binary")
    def sets_of(texts: pd.Series) -> pd.DataFrame:
        compress, found = zstandard.ZstdCompressor(level=1).compress, []
        whole = texts.tolist()
        for a, b in in_chunks(whole, 2_000_000):
            lines = [plain(t) for t in whole[a:b]]
            sets = ShingleSets(lines, words)
            found.append(pd.DataFrame({"key": sets.digests(), "size": sets.sizes, "text": [compress(t) for t in lines]}))
        return pd.concat(found)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), sets_of(F.col(text_col)).alias("set"))
    rows = stored(rows.select("row", "id", "set.*"), "shingle-sets")
    filled = rows.where("size > 0")
    sets = stored(filled.groupBy("key").agg(F.min("row").alias("row"), F.max("size").alias("size"), F.min("id").alias("id")), "distinct-sets")
    able = able_sets(docs.select(text_col), sets.select("key", "size"), percent, words)
    one = sets.join(able, "key", "left_semi").select("key", "row")
    texts = stored(rows.join(one, ["key", "row"]).select("key", "size", "text"), "candidate-texts")
    regions = candidate_regions(texts, percent, words)
    labels = connected_components(similarity_links(regions, texts, percent, words, region_shingles))

    named = sets.join(labels, sets.key == labels.node, "left").select("key", "id", F.coalesce("component", "key").alias("label"))
    named = stored(named, "set-labels")
    names = named.groupBy("label").agg(F.min("id").alias("component_id"))
    names = stored(spread_join(named.select("key", "label"), names, "label").select("key", "component_id"), "set-names")
    linked = spread_join(filled.select("row", "id", "size", "key"), names, "key").select("id", "size", "component_id")
    alone = rows.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def documents_by_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of each document among all that share four fifths of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
