"""Draw documents that resemble a target collection, by importance resampling over segments.

A text's features are its runs of words, hashed into buckets. Texts are cut at their newlines, and each distinct
line is hashed once, however many documents repeat it: its counts are multiplied by its occurrences. Runs of words
that cross a newline belong to no line and are added document by document.

A bucket's gain tells how much more common it is in the target than in the corpus. A document's weight is the mean
gain of its features, and documents are drawn without replacement by weight plus Gumbel noise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.skew import spread_join
from reelhouse.llm.words import stored

BUCKETS = 10_000
SEED = 2024
PERCENT = 10
SHORTEST = 20

#: Letters, digits and all characters beyond ASCII.
FEATURE_WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in order. Only A to Z are put in lower case."""
    found = F.regexp_extract_all(text, F.lit(FEATURE_WORD), F.lit(0))
    # lower() would change other letters too, and translate() is slow.
    return F.transform(
        found, lambda w: F.when(F.octet_length(w) == F.length(w), F.lower(w)).otherwise(F.translate(w, _UPPER, _LOWER))
    )


def bucket(feature: Column, buckets: int) -> Column:
    return F.pmod(F.crc32(feature), F.lit(buckets)).cast("int")


def runs(words: Column, length: int) -> Column:
    """All runs of ``length`` consecutive words, joined by one space."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.coalesce(
        F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " ")), F.array().cast("array<string>")
    )


def inner_features(words: Column, longest: int, buckets: int) -> Column:
    """Buckets of the runs of 1 to ``longest`` words."""
    found = [words, *(runs(words, k) for k in range(2, longest + 1))]
    return F.transform(F.concat(*found), lambda f: bucket(f, buckets))


def crossing_features(lines: Column, longest: int, buckets: int) -> Column:
    """Buckets of the runs of 2 to ``longest`` words of a text that reach over a newline."""
    numbered = F.transform(lines, lambda line, i: F.transform(words_of(line), lambda w: F.struct(i.alias("line"), w.alias("word"))))
    words = F.flatten(numbered)

    def over(length: int) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
        pieces = F.transform(starts, lambda i: F.slice(words, i, length))
        pieces = F.filter(pieces, lambda p: F.element_at(p, 1)["line"] != F.element_at(p, -1)["line"])
        return F.coalesce(F.transform(pieces, lambda p: bucket(F.array_join(p["word"], " "), buckets)), F.array().cast("array<int>"))

    return F.concat(F.array().cast("array<int>"), *(over(k) for k in range(2, longest + 1)))


def line_digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


class Segments:
    """The distinct lines of a collection with their features, and where they stand.

    ``places`` has a row for every line of every text: ``row`` (which text), ``at`` and ``line`` (a digest).
    ``lines`` has each distinct line's ``times``, number of ``words`` and feature ``buckets``.
    ``texts`` has ``row``, ``id`` and the buckets of features that ``cross`` newlines.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int):
        lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
        self.texts = stored(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                F.col(id_col).alias("id"),
                F.transform(lines, line_digest).alias("lines"),
                crossing_features(lines, longest, buckets).alias("cross"),
            ),
            "segmented",
        )
        self.places = self.texts.select("row", F.posexplode("lines").alias("at", "line"))
        distinct = docs.select(F.explode(lines).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
        distinct = distinct.select(line_digest(F.col("text")).alias("line"), "times", words_of(F.col("text")).alias("found"))
        features = inner_features(F.col("found"), longest, buckets).alias("buckets")
        self.lines = stored(distinct.select("line", "times", F.size("found").alias("words"), features), "segments")

    def counts(self, buckets: int) -> list[int]:
        """How often each bucket occurs in the whole collection."""
        inside = self.lines.select("times", F.explode("buckets").alias("bucket"))
        across = self.texts.select(F.lit(1).cast("long").alias("times"), F.explode("cross").alias("bucket"))
        found = inside.unionByName(across).groupBy("bucket").agg(F.sum("times").alias("n"))
        held = dict(map(tuple, found.collect()))  # one row for each bucket
        return [held.get(b, 0) for b in range(buckets)]


def gains(target: list[int], corpus: list[int]) -> list[int]:
    """1000 times the logarithm of each bucket's share in the target over that in the corpus, each count raised by one."""
    buckets = len(corpus)
    wanted, held = float(sum(target) + buckets), float(sum(corpus) + buckets)
    return [math.floor(1000 * math.log((t + 1.0) * held / ((s + 1.0) * wanted))) for t, s in zip(target, corpus)]


def importance_weights(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 1, buckets: int = BUCKETS
) -> DataFrame:
    """(row, id, n_words, n_features, weight) for every document; ``target`` has a column of the same name for its texts."""
    corpus = Segments(docs, id_col, text_col, longest, buckets)
    wanted = Segments(target.withColumn("none", F.lit(None)), "none", text_col, longest, buckets)
    table = F.split(F.lit(",".join(map(str, gains(wanted.counts(buckets), corpus.counts(buckets))))), ",").cast("array<long>")

    def total(found: Column) -> Column:
        return F.aggregate(found, F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(table, b))

    lines = stored(corpus.lines.select("line", "words", F.size("buckets").alias("features"), total(F.col("buckets")).alias("gain")), "line-gains")
    # Every text has a line, if an empty one.
    per_text = spread_join(corpus.places, lines, "line").groupBy("row").agg(
        F.sum("words").alias("n_words"), F.sum("features").alias("features"), F.sum("gain").alias("gain")
    )
    features = F.col("features") + F.size("cross")
    gain = F.col("gain") + total(F.col("cross"))
    return corpus.texts.join(per_text, "row").select(
        "row", "id", "n_words", features.alias("n_features"), F.when(features > 0, F.floor(gain / features)).otherwise(0).alias("weight")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    shortest: int = SHORTEST,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Every document's id, ``n_features``, ``weight``, ``score`` and, if drawn, ``rank`` (from 1, by falling score).

    Drawn are ``percent`` of the documents with ``shortest`` words or more, those with the highest scores; ties go to the
    smaller id. NULL and empty texts have no features and weight 0. Documents without an id come first in ties, and repeated
    rows are drawn one by one. Noise depends on ``seed`` and id alone, so a rerun draws the same. Other columns are not read.
    """
    rows = importance_weights(docs, target, id_col, text_col, longest, buckets)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))
    rows = stored(rows.withColumn("score", score), "importance")

    enough = F.col("n_words") >= shortest
    wanted = rows.where(enough).count() * percent // 100
    # Scores are whole numbers in a narrow range: there are few different ones, and the noise lets none
    # hold more than a small part of all rows. So each score is put in order by itself.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = rows.where(enough).groupBy("score").count().select("score", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    within = Window.partitionBy("score").orderBy("id", "row")
    drawn = rows.where(enough).join(scores.where(F.col("above") < wanted), "score")
    drawn = drawn.withColumn("rank", F.col("above") + F.row_number().over(within)).where(F.col("rank") <= wanted).select("row", "rank")
    return rows.join(drawn, "row", "left").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, those most like the benchmark's texts by word frequencies, with every document's weight."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
