import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import vector_search


def reference(rows, queries, k=5):
    whole = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, q in whole:
        if queries(i):
            best = sorted((-int(q @ v), j) for j, v in whole if j != i)[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")


def test_results_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 70)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(3)
    rows = [(i, np.round(rng.normal(0, 0.3, 6) * (rng.random(6) < 0.6), 2).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 460)]  # ties
    rows += [(500, None), (501, []), (505, [1.0, None, 0, 0, 0, 0]), (510, [float("nan")] * 6), (515, [float("inf")] * 6), (None, rows[0][1])]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = vector_search.top_k(vectors(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == reference(rows, lambda i: i % 5 == 0)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.25, 0.0]), (2, [0.0, 0.0])]
    got = vector_search.top_k(vectors(spark, rows), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == reference(rows, lambda i: i == 0)
    assert vector_search.top_k(vectors(spark, rows[:1]), F.lit(True)).collect() == []
    assert vector_search.top_k(vectors(spark, rows[:1]).where("false"), F.lit(True)).collect() == []


def test_repeated_queries_and_vectors_of_other_lengths(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 1.0]), (3, [1.0] * 3), (4, [2.0] * 3), (5, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(vectors, F.col("vec_id").isin(0, 3), k=5, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 3), (0, 1, 2, 3), (0, 2, 1, 2), (0, 2, 1, 2), (3, 1, 4, 6)]


def test_nearest_embeddings_match_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    kept = [(r.vec_id, r.embedding) for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids = np.array([i for i, _ in kept])
    whole = np.floor(256 * np.array([v for _, v in kept], np.float64)).astype(np.int64)
    expected = []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        best = [k for k in np.lexsort((ids, -scores)) if k != at][:5]
        expected += [(int(ids[at]), rank + 1, int(ids[k]), int(scores[k])) for rank, k in enumerate(best)]
    found = vector_search.nearest_embeddings(spark, sf001)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
