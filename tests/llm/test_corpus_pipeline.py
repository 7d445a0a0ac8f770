"""All texts, labels and benchmark items here are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline

WORDS = "the river old stone house garden morning people walked slowly toward market under bright winter sky and spoke".split()
ITEM = "which small planet did the tired astronomer name after her grandmother in spring"

#: Columns that the stages must pass on, with names that are likely inside a join or a window.
EXTRA = ["id", "id_", "own", "doc", "copies", "copies_", "copy_", "crc_", "size", "text_", "print", "class", "n"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + ("," if rng.random() < 0.1 else "") for _ in range(n)).capitalize() + "."


def corpus():
    rng = random.Random(4)
    texts = {i: prose(rng, rng.randrange(40, 200)) for i in range(120)}
    texts |= {i: " ".join("#$%{0}@!<>^{0}~|".format(rng.randrange(10**6)) for _ in range(30)) for i in range(200, 240)}
    quality = {i: int(i < 200) for i in texts}
    texts[120] = texts[3].upper().replace(" ", "\n")  # a copy but for case and white space
    texts[121] = texts[4]
    texts[122] = f"{prose(rng, 3000)} {ITEM.title()}? {prose(rng, 3000)}"
    texts |= {123: "", 124: None, 125: prose(rng, 30_000)}
    rows = [(i, t, None if i % 7 == 0 else "en", (None, "web", "web", "books")[i % 4]) for i, t in texts.items()]
    return rows + [rows[5], (None, texts[6] + " Without an id.", None, None)], quality


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, quality = corpus()
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    docs = spark.createDataFrame([(*r, *(f"{c} of {r[0]}" for c in EXTRA)) for r in rows], schema)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([*quality.items(), (999, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, ITEM), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), stage(spark, docs, folder).schema)
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        kept[name] = docs.collect()
        for row in kept[name]:
            assert all(row[c] == f"{c} of {row.doc_id}" for c in EXTRA)
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in kept.items()}
    assert set(range(122)) | {None} <= set(ids["quality"]) and not set(range(200, 240)) & set(ids["quality"])
    assert set(ids["quality"]) - set(ids["near_duplicates"]) >= {120, 121} and {3, 4} <= set(ids["near_duplicates"])
    assert max(ids["near_duplicates"].values()) == 1
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {122}
    assert max(ids["mixing"].values()) <= 3 and ids["mixing"] == ids["sharding"]
    slots = defaultdict(list)
    for r in kept["sharding"]:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_documents_give_no_shards(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
