"""All texts here are made up for the tests."""

import random

from reelhouse.llm import decontamination
from reelhouse.llm.decontamination import contaminated_documents, plain_words, shingles, without_contamination


def corpus(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([5, 6, 9, 17, 33, 60, 130] * 6)] + [(90, None), (91, ""), (92, "w1 w2 w3"), (0, "again the same id here ok")]
    docs = [(0, None), (1, ""), (2, "w1 w2 w3"), (None, "x " + items[3][1])]
    for i in range(3, 200):
        own = text(rng.choice([10, 300, 9000 if i % 20 == 0 else 50])).split()
        if i % 3:
            words = items[i % 42][1].split()
            for _ in range(i % 5):  # changed words lower the share that is left
                words[rng.randrange(len(words))] = "other"
            at = rng.randrange(len(own))
            own[at:at] = " ".join(words).upper().replace(" ", ",\n", i % 4).split(" ")
        docs.append((i, " ".join(own)))
    docs.append(docs[5])
    return (
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
        docs,
        items,
    )


def reference(docs, items):
    parts = [(i, shingles(plain_words(t))) for i, t in items]
    found = []
    for doc, text in docs:
        own = shingles(plain_words(text))
        found += [(doc, i, len(p & own) / len(p)) for i, p in parts if p and len(p & own) >= 0.8 * len(p)]
        words = [b"", *plain_words(text).split(), b""]  # items of fewer words than a shingle are found whole
        found += [(doc, i, 1.0) for i, t in items if 0 < len((t or "").split()) < 5 and b" %b " % plain_words(t) in b" ".join(words)]
    return sorted(found, key=str)


def test_documents_match_counting_all_shingles(spark):
    docs, benchmark, doc_rows, items = corpus(spark)
    want = reference(doc_rows, items)
    assert len(want) > 50 and any(c < 1 for _, _, c in want)
    assert sorted(map(tuple, contaminated_documents(docs, benchmark).collect()), key=str) == want
    clean = without_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() - sum(bool(reference([d], items)) for d in doc_rows)


def test_large_benchmarks_are_searched_in_blocks(spark):
    docs, benchmark, doc_rows, items = corpus(spark)
    blocks = list(decontamination.benchmark_blocks(benchmark, 10))
    assert len(blocks) > 3
    found = [(d, *hit) for b in blocks for (d, _), hits in zip(doc_rows, b.search([t for _, t in doc_rows], 0.8)) for hit in hits]
    assert sorted(found, key=str) == reference(doc_rows, items)


def test_items_at_the_very_end_of_long_texts_are_found():
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([12, 17, 40, 130] * 10)]
    index = decontamination.BenchmarkIndex(items)
    for i, item in items:
        for n in range(600, 632):
            assert index.search([f"{text(n)} {item}"], 0.8) == [[(i, 1.0)]], (i, n)


def test_empty_tables(spark):
    docs, benchmark, _, _ = corpus(spark)
    assert contaminated_documents(docs.where("false"), benchmark).collect() == []
    assert contaminated_documents(docs, benchmark.where("false")).collect() == []


def test_items_of_any_length_are_found(spark):
    words = [f"w{i}" for i in range(4000)]
    items = [(n, " ".join(words[100 * n : 100 * n + n])) for n in range(1, 10)] + [(10, ""), (11, None)]
    texts = [f"before {text} after" for _, text in items] + [" ".join(words[100 * n : 100 * n + n - 1]) for n in range(1, 6)]
    index = decontamination.BenchmarkIndex(items)
    found = [[i for i, share in hits if share == 1.0] for hits in index.search(texts, 0.8)]
    assert found == [[n] for n in range(1, 10)] + [[], []] + [[]] * 5


def test_every_exact_five_word_item_is_found():
    items = [(i, " ".join(f"a{i}b{k}" for k in range(5))) for i in range(3000)]
    texts = [f"some words {text} and more words that follow it here" for _, text in items]
    found = decontamination.BenchmarkIndex(items).search(texts, 0.8)
    assert found == [[(i, 1.0)] for i in range(3000)]


def test_blocks_are_searched_one_after_another(spark, monkeypatch):
    monkeypatch.setattr(decontamination.benchmark_blocks, "__defaults__", (2, 0.8))
    items = spark.createDataFrame([(i, " ".join(f"i{i}w{k}" for k in range(30))) for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"x i{i}w" + f" i{i}w".join(map(str, range(30)))) for i in range(6)] + [(9, "clean")], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(6)]
    assert [r.doc_id for r in decontamination.without_contamination(docs, items).collect()] == [9]
