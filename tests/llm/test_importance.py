"""All texts here are made up for the tests."""

import hashlib
import math
import re
from zlib import crc32

import pytest

from reelhouse.llm import importance
from reelhouse.llm.skew import spread_join

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text, longest, buckets):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return words, [crc32(r.encode()) % buckets for r in runs]


def plain_resample(docs, target, percent=10, shortest=20, seed=2024, longest=1, buckets=10_000):
    """(id, n_features, weight, score, rank) of each document, worked out one by one."""
    found = [(i, *plain_features(t, longest, buckets)) for i, t in docs]
    corpus, wanted = [0] * buckets, [0] * buckets
    for _, _, own in found:
        for b in own:
            corpus[b] += 1
    for text in target:
        for b in plain_features(text, longest, buckets)[1]:
            wanted[b] += 1
    s, t = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((y + 1) * (s + buckets) / ((x + 1) * (t + buckets)))) for x, y in zip(corpus, wanted)]
    rows = []
    for i, words, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= shortest))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order[: len(order) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_documents_match_a_plain_version(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("text").collect()]
    found = importance.documents_like_benchmark(spark, sf001)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in found.dtypes} == {"bigint"}
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == plain_resample(docs, target)


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_texts_and_runs_across_newlines(spark, longest):
    texts = [None, "", "\n\n", "one\ntwo\n\nthree four", "One two\nthree", "ÀÉ x-y 5_6\r\nß", "same line\n" * 50, "a\nb" * 9, "one\ntwo\n\nthree four"]
    docs = list(enumerate(texts))
    target = ["two three", None, "same line same"]
    frame = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, line string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(frame, wanted, percent=60, shortest=2, longest=longest, buckets=50)
    expected = plain_resample(docs, target, percent=60, shortest=2, longest=longest, buckets=50)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == expected


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    target = spark.createDataFrame([("word",)], "text string")
    ranks = sorted(r["rank"] for r in importance.resample(docs, target, percent=100).collect())
    assert ranks == [1, 2, 3, 4]
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == 4


def test_a_hot_key_is_joined_whole(spark):
    many = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS k")
    one = spark.range(500).selectExpr("id AS k", "id * 2 AS v")
    joined = spread_join(many, one, "k")
    assert joined.count() == 20_000 and joined.where("v <> 2 * k").count() == 0
    assert spread_join(many.limit(0), one, "k").count() == 0
