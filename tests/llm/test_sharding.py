"""All texts here are made up for the tests."""

import random
import zlib
from collections import defaultdict

from reelhouse.llm import sharding


def check(rows, texts, shards):
    """Sizes, checksums and gapless slots; returns the bytes of each shard."""
    slots, held = defaultdict(list), [0] * shards
    assert len(rows) == len(texts)
    for r in rows:
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
    want = [(len((t or "").encode()) + 8, None if t is None else zlib.crc32(t.encode())) for t in texts]
    assert sorted(((r["size"], r.text_crc32) for r in rows), key=str) == sorted(want, key=str)
    return held


def test_even_shards_keep_copies_together(spark):
    rng = random.Random(2)
    texts = ["é" * min(2000, int(rng.paretovariate(1.1) * 20)) + str(i) for i in range(1500)]
    texts += [t for t in texts[:40] for _ in range(5)] + [None, None, "", ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard_documents(docs, 6).collect()
    held = check(rows, texts, 6)
    assert max(held) - min(held) < 0.01 * sum(held) / 6
    where = defaultdict(set)
    for r in rows:
        where[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in where.values())


def test_a_group_larger_than_a_shard_fills_few(spark):
    texts = ["copied many times over"] * 500 + [f"single text {i}" for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, 8).collect()
    held = check(rows, texts, 8)
    assert max(held) - min(held) < 100
    counts = defaultdict(int)
    for r in rows:
        counts[r.shard] += r.doc_id < 500
    assert sum(sorted(counts.values())[-4:]) > 450


def split_groups(rows):
    """Number of groups of linked rows that stand in more than one shard."""
    where = defaultdict(set)
    for r in rows.where("grp IS NOT NULL").collect():
        where[r.grp].add(r.shard)
    return sum(len(s) > 1 for s in where.values())


def test_few_copies_in_a_large_corpus_meet(spark):
    rows = spark.range(40_000).selectExpr("id", "IF(id < 30, id % 15, NULL) AS grp", "100L AS size")
    assert split_groups(sharding.balanced_shards(rows, 8)) == 0


def test_pairs_stay_whole_however_much_they_hold(spark):
    for pairs in (3500, 5000):  # 70% and all of the bytes
        rows = spark.range(10_000).selectExpr("id", f"IF(id < {2 * pairs}, id % {pairs}, NULL) AS grp", "100 + id % 7 AS size")
        placed = sharding.balanced_shards(rows, 8).cache()
        assert split_groups(placed) == 0
        held = [r[1] for r in placed.groupBy("shard").agg({"size": "sum"}).collect()]
        assert len(held) == 8 and max(held) - min(held) < 0.01 * sum(held) / 8


def test_large_groups_find_room_beside_each_other():
    sizes = [60] * 4 + [40] * 4
    places, loads = sharding.pack([(size, 0) for size in sizes], 4, 100, 1.0)
    assert all(len(own) == 1 for own in places) and loads == [100] * 4
    places, loads = sharding.pack([(250, 1), (50, 1), (50, 1)], 4, 100, 1.0)
    assert [len(own) for own in places] == [3, 1, 1] and sum(loads) == 350


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(sharding.shard_documents(docs, 3).collect(), [t for _, t in rows], 3)
    whole = sharding.with_shards(docs, 3)
    assert whole.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in whole.collect()))) == sorted(map(str, rows))


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_neighbours_meet_in_rounds_within_quotas(spark, monkeypatch):
    # A third member stands apart in each group, and only one shard has room: it opens the way for the others in turn.
    rows = [("a", 2), ("a", 2), ("a", 1), ("b", 1), ("b", 1), ("b", 0), ("c", 0), ("c", 0), ("c", 2)]
    rows = [(i, grp, 10, shard) for i, (grp, shard) in enumerate(rows)]
    rows += [(20, "x", 70, 0), (21, "y", 70, 1), (22, "z", 60, 2)]
    linked = spark.createDataFrame(rows, "id long, grp string, size long, shard int")
    rounds, stored = [], sharding.stored
    monkeypatch.setattr(sharding, "stored", lambda df, name: rounds.append(name) or stored(df, name))
    moved = sharding.move_to_neighbours(linked, 3, 100, 1).collect()
    assert rounds.count("shard-round") == 4  # nobody moves in the last one
    assert {(r.grp, r.shard) for r in moved} == {("a", 2), ("b", 1), ("c", 0), ("x", 0), ("y", 1), ("z", 2)}
    assert len(moved) == len(rows)


def test_rows_without_an_id_keep_their_own_columns(spark):
    rows = [(None, "same", "a"), (None, "same", "b"), (None, "same", "b"), (1, "x", "c"), (1, "x", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    whole = sharding.with_shards(docs, 2).collect()
    assert sorted(((r.doc_id, r.text, r.source) for r in whole), key=str) == sorted(rows, key=str)
    assert len({(r.shard, r.slot) for r in whole}) == len(rows)


def test_registered_columns(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()]
    placed = sharding.document_shards(spark, sf001).orderBy("doc_id").collect()
    assert {(r.law, r.grown_shard) for r in placed} == {("bytes", None)} and {r.shard for r in placed} == set(range(24))
    check(placed, texts, 24)
