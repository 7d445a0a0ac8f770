"""All texts here are made up for the tests."""

import random

import pytest

from reelhouse.llm import jaccard_join


def plain_groups(docs, percent=80, words=5):
    """(id, number of shingles, smallest id reached), comparing all pairs."""
    sets = []
    for _, text in docs:
        own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " "))
        own = [w for w in own.split(" ") if w]
        runs = {" ".join(own[i : i + words]) for i in range(len(own) - words + 1)} or ({" ".join(own)} if own else set())
        sets.append(runs)
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 4 * len(a) <= 5 * len(b) * 80 // min(percent, 80) and 4 * len(b) <= 5 * len(a) * 80 // min(percent, 80):
                both = len(a & b)
                if 100 * both >= percent * (len(a) + len(b) - both):
                    parent[root(i)] = root(j)
    least = {}
    for i, (name, _) in enumerate(docs):
        if name is not None:
            least[root(i)] = min(name, least.get(root(i), name))
    return [(name, len(s), least.get(root(i))) for i, ((name, _), s) in enumerate(zip(docs, sets))]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x or 0) for x in r))


def test_documents_match_all_pairs(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = jaccard_join.documents_by_similarity(spark, sf001)
    assert found.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint")]
    assert ordered(found.collect()) == ordered(plain_groups(docs))


def altered(rnd, words, share):
    return [rnd.choice(("swap", "new", w)) if rnd.random() < share else w for w in words]


def chained_texts(seed=5, families=4, members=40):
    """Families of texts, each altered a little from one before it, so that chains of links cross the families' width."""
    rnd, texts = random.Random(seed), []
    common = [f"shared{i}" for i in range(30)]
    for family in range(families):
        grown = [[f"f{family}w{rnd.randrange(400)}" for _ in range(90)] + common]
        while len(grown) < members:
            grown.append(altered(rnd, rnd.choice(grown), rnd.choice((0.004, 0.02, 0.05))))
        texts += [" ".join(words) for words in grown]
    rnd.shuffle(texts)
    return texts


@pytest.mark.parametrize(("region_shingles", "pivots"), [(1_000_000, 256), (900, 5)])
def test_regions_of_any_size_give_the_same_groups(spark, monkeypatch, region_shingles, pivots):
    monkeypatch.setattr(jaccard_join, "PIVOTS", pivots)
    docs = list(enumerate(chained_texts(members=25)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = jaccard_join.similar_documents(frame, region_shingles=region_shingles)
    assert ordered(found.collect()) == ordered(plain_groups(docs))


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", " \n\t", "One two", "one  TWO", "a b c d e", "A b c d\ne", long, long + " end", "x " * 5000, "x x x x x x", "É a", "é a", None]
    docs = [*enumerate(texts), (3, "One two"), (None, long), (None, "alone here")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int")
    found = jaccard_join.similar_documents(frame)
    assert ordered(found.collect()) == ordered(plain_groups(docs))
    assert jaccard_join.similar_documents(frame.limit(0)).count() == 0
