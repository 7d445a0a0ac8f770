"""All texts here are made up for the tests."""

import numpy as np
import xxhash

from reelhouse.llm import simhash


def reference_fingerprint(text):
    ascii_lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in ascii_lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def reference_components(ids, prints, bits=3):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                parent[root(i)] = root(j)
    members = {}
    for i in range(len(ids)):
        members.setdefault(root(i), []).append(ids[i])
    return [min((x for x in members[root(i)] if x is not None), default=None) for i in range(len(ids))]


ODD_TEXTS = [None, "", " \t\n ", "One", "one two", "ÀB c d e", "a b c", "A\tB\rC", "x " * 70000, "a b c", "É É É É"]


def test_fingerprints_match_a_plain_version():
    for text in ODD_TEXTS:
        assert simhash.text_fingerprint(text) == reference_fingerprint(text), text


def test_anchors_bring_every_near_pair_together():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 400, dtype=np.uint64)
    for bits in (0, 1, 2, 3):
        other = prints.copy()
        for i in range(len(other)):
            for b in rng.choice(64, bits, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(b)
        a, at = simhash.anchors(prints)
        b, bt = simhash.anchors(other)
        seen = {(x, y) for x, y in zip(a.tolist(), at.tolist())}
        met = {y for x, y in zip(b.tolist(), bt.tolist()) if (x, y) in seen}
        assert met == set(range(len(prints)))


def test_large_group_gives_a_forest_that_keeps_classes():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 3, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << np.arange(40, dtype=np.uint64)) for c in centres]))
    left, right = simhash.linked_pairs(prints, np.zeros(len(prints), np.int64), 3)
    assert len(left) == len(prints) - 3
    assert all(np.bitwise_count(left ^ right) <= 3)


def test_documents_match_a_plain_version(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from the old stone house " * 6
    texts = [*ODD_TEXTS, base, base + "today", "now " + base, base.replace("lazy", "idle", 1), base.upper()]
    ids = [*range(50, 50 + len(texts) - 2), None, 50]
    rows = [(i, t, "clash", 1) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str)
    prints = [reference_fingerprint(t) for t in texts]
    want = zip(ids, (f"{p:016x}" for p in prints), reference_components(ids, prints))
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_one_of_several_copies_without_an_id_stays(spark):
    texts = ["a b c d e f", "a b c d e f", "other words in this one", "g h i j k l", "g h i j k l"]
    rows = [*((None, t, i) for i, t in enumerate(texts)), (7, "g h i j k l", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(7, texts[3]), (None, texts[0]), (None, texts[2])], key=str)
