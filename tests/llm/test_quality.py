"""All texts here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import quality


def corpus(spark, n=400):
    rng = random.Random(1)
    words = "some clean words of plain prose that people might well write on any day".split()
    rows = []
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randrange(4, 200))]
        bad = i % 4 == 0
        rows.append((i, "".join(f"{w.upper()}!! $$ " for w in own) if bad else " ".join(own).capitalize() + ".", int(not bad)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows], "doc_id long, quality int, toxic int")
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    model = quality.train_quality(docs.where(~quality.held_out()), labels.where(~quality.held_out()))
    tested = docs.where(quality.held_out()).select("doc_id", quality.quality_score(model).alias("chance")).join(labels, "doc_id")
    right = tested.select(F.avg(((F.col("chance") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98


def test_scores_match_the_normal_densities():
    rng = np.random.default_rng(0)
    x = {c: rng.normal(c, 1 + c, (500, len(quality.STATISTICS))) for c in (0, 1)}
    model = quality.fit_quality({c: (len(v), v.sum(axis=0), v.T @ v) for c, v in x.items()}, pooled=0.0, diagonal=0.0)
    at = x[0][:20]
    density = []
    for v in x.values():
        spread = np.cov(v.T, bias=True) + 1e-4 * np.eye(v.shape[1])
        gap = at - v.mean(axis=0)
        density.append(-0.5 * np.einsum("ij,jk,ik->i", gap, np.linalg.inv(spread), gap) - 0.5 * np.linalg.slogdet(spread)[1])
    assert np.allclose(model.scores(at), 1 / (1 + np.exp(density[0] - density[1])))


def test_odd_texts_and_labels(spark):
    docs, labels = corpus(spark, 60)
    odd = spark.createDataFrame(
        [(900, None, 0.0), (901, "", 0.0), (902, " \n", 0.0), (None, "x", 0.0), (903, "é🎬 " * 50000, 0.0)], docs.schema
    )
    marks = spark.createDataFrame([(900, None, 0), (901, 7, 0), (None, 1, 1), (1, 1, 0)], labels.schema)
    model = quality.train_quality(docs.unionByName(odd), labels.unionByName(marks))
    scores = [r[0] for r in odd.select(quality.quality_score(model)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_empty_tables_and_one_class(spark):
    docs, labels = corpus(spark, 40)
    for marks in (labels.where("false"), labels.where("quality = 1")):
        model = quality.train_quality(docs, marks)
        assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(model)).collect())
    assert quality.good_documents(docs.where("false"), labels).collect() == []
