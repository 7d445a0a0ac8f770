"""All texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import mixing


def reference_targets(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight, stop full sources, and share again until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return {s: share.get(s, most * sizes[s]) for s in names}
        full |= over


def corpus(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("b", 900), ("a", 40), (None, 60), ("Z", 3), ("é", 200), ("empty", 2)):
        for _ in range(n):
            words = 0 if source == "empty" else min(3000, int(rng.paretovariate(1.2) * 10))
            rows.append((len(rows), "w " * words, source, -1))
    rows += [(len(rows), None, "a", -1), (7, "twice the same id", "b", -1), (None, "no id", "b", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture(params=[4096, 64])
def block_rows(request, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", request.param)


def test_sources_meet_their_targets(spark, block_rows):
    docs = corpus(spark)
    words = docs.select("source", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")).alias("n"))
    want = reference_targets({r[0]: r[1] for r in words.groupBy("source").agg(F.sum("n")).collect()})
    mixed = mixing.mix_documents(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_documents(docs).collect()))
    assert sum(want.values()) == pytest.approx(sum(r["size"] for r in rows))
    targets = sorted({(round(r.target, 3)) for r in rows})
    assert targets == sorted({round(t, 3) for t in want.values()})
    for target in want.values():
        taken = sum(r["size"] * r.copies for r in rows if abs(r.target - target) < 1e-3)
        assert abs(taken - target) <= max(0.02 * target, 30)


def test_settle_keeps_both_totals():
    rng = random.Random(5)
    sizes = sorted((float(rng.randrange(1, 500)) for _ in range(300)), reverse=True)
    chances, draws = [0.3] * 300, [rng.random() for _ in range(300)]
    out = mixing.settle(sizes, chances, draws, land=False)
    assert sum(0 < c < 1 for c in out) <= 2
    assert sum(out) == pytest.approx(90) and sum(a * b for a, b in zip(out, sizes)) == pytest.approx(0.3 * sum(sizes))
    landed = mixing.settle(sizes, chances, draws, land=True)
    assert set(landed) == {0.0, 1.0} and abs(sum(landed) - 90) < 10
    assert mixing.settle([], [], [], land=True) == []


def test_take_mix_repeats_rows(spark):
    docs = corpus(spark)
    copies = {r.doc_id: r.copies for r in mixing.mix_documents(docs).collect() if r.doc_id not in (7, None)}
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    got = {r[0]: r[1] for r in taken.where("doc_id <> 7").groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in copies.items() if n}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(empty).collect() == []


def test_rows_without_an_id_are_taken_as_planned(spark):
    rows = [(None, "word " * (i % 9 + 1), "abc"[i % 3]) for i in range(900)] + [(i, "word " * 5, "c") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = {r.source: r.n for r in mixing.mix_documents(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect()}
    taken = mixing.take_mix(docs).groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n"))
    assert {r.source: r.n for r in taken.collect()} == planned
