"""All texts here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import language_id

WORDS = {
    "en": "the of and that with this from have were which their would there what about".split(),
    "de": "der die und nicht eine sich auch nach über können schön werden zwischen für".split(),
    "fr": "les des une est dans qui pour pas sur avec été même après où être".split(),
    "es": "los las una que del con para más está también año niño según donde".split(),
    "ru": "и в не на что он как это по но они мы этот который".split(),
    "el": "και το της είναι για που από με στην του δεν αυτό".split(),
    "tr": "ve bir bu için çok daha olarak gibi sonra kadar değil ancak".split(),
}


def corpus(spark, languages):
    rng = random.Random(9)
    rows = [(i, lang, " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randrange(4, 60)))) for i in range(600) for lang in [languages[i % len(languages)]]]
    return spark.createDataFrame([(i, t, lang, 0.1) for i, lang, t in rows], "doc_id long, text string, lang string, score double")


def accuracy(docs):
    model = language_id.train_languages(docs.where(~language_id.held_out()))
    found = docs.where(language_id.held_out()).select("lang", language_id.language(model).alias("found"))
    return found.select(F.avg((F.col("found.lang") == F.col("lang")).cast("int"))).first()[0]


def test_held_out_accuracy(spark):
    assert accuracy(corpus(spark, ["en", "de", "fr", "es"])) > 0.99
    assert accuracy(corpus(spark, list(WORDS))) > 0.99  # drawn codewords
    assert accuracy(corpus(spark, ["en", "de"])) > 0.99


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 6, 7, 40):
        codes = language_id.codewords(n)
        apart = [np.sum(codes[i] != codes[j]) for i in range(n) for j in range(i)]
        assert min(apart) >= codes.shape[1] / 4


def test_odd_texts(spark):
    model = language_id.train_languages(corpus(spark, ["en", "de"]))
    texts = [None, "", " \n", "123 !? 🎬", "é", "the", "THE OF AND " * 40000, "the der of die and und that nicht"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(language_id.language(model)).collect()]
    assert [f.lang for f in found[:4]] == ["und"] * 4
    assert found[5].lang == found[6].lang == "en" and all(0 <= f.score <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    docs = corpus(spark, ["en"])
    assert {r[0].lang for r in docs.select(language_id.language(language_id.train_languages(docs))).collect()} == {"en"}
    model = language_id.train_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0].lang for r in docs.select(language_id.language(model)).collect()} == {"und"}
