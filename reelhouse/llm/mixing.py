"""Mix sources to target weights by balanced (cube method) sampling.

Each source has a target number of words. Its documents are all taken
``floor(target / size of the source)`` times, and the fraction left over is the
chance of one more copy. The cube method turns those chances into decisions:
it moves them along directions that change neither the expected number of
documents nor the expected number of words, until each is 0 or 1. That leaves
two open chances at most in each block of documents; they meet in a next, much
smaller round. The last few of a source are rounded to come nearest to its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import stored, word_count

#: Weights of the sources in ascending order of their names, repeated as needed.
SOURCE_WEIGHTS = (1, 2, 3)

#: The most times that a document is taken.
MAX_COPIES = 3

#: Documents of a source that are held back for the last rounding.
LANDING_ROWS = 12

#: Documents whose chances are settled together in one task.
BLOCK_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Iterable[int] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, docs, target) from rows of (source, size).

    The targets share the total size by weight. None exceeds ``max_copies``
    times its source's size; what that frees goes to the others by weight.
    NULL is a source of its own and comes last.
    """
    listed = F.array(*(F.lit(float(w)) for w in weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = sources.withColumn("weight", listed[(F.row_number().over(by_name) - 1) % F.size(listed)])
    # With sources in the order in which a rising share of words per weight
    # fills them, the common share is the highest that the total leaves for
    # the sources from some place on.
    limit = F.col("source_size") * F.lit(float(max_copies))
    fill = Window.orderBy(limit / F.col("weight"), "weight").rowsBetween(0, Window.unboundedFollowing)
    filled = Window.orderBy(limit / F.col("weight"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(filled), F.lit(0.0))
    sources = sources.withColumn("share", left / F.sum("weight").over(fill))
    target = F.least(limit, F.max("share").over(everywhere) * F.col("weight"))
    return sources.select("source", "source_size", "docs", target.alias("target"))


def settle(sizes: list[float], chances: list[float], draws: list[float], land: bool) -> list[float]:
    """Chances moved to 0 or 1 with their sum and their size-weighted sum kept.

    Two chances at most stay open. With ``land`` none does: those two and a few
    units held back for it are rounded together, so that the size-weighted sum
    is met as nearly as they allow. ``draws`` are uniform random numbers, one a
    unit. Large units should come first: then only small ones are left open.
    """
    out = list(chances)
    # Held back are units of all sizes, from the largest ones to the smallest.
    held = {len(out) >> k for k in range(1, LANDING_ROWS)} | {len(out) - 1} if land and out else set()
    pool: list[int] = []
    for i in sorted(set(range(len(out))) - held):
        draw = draws[i]
        if 0 < out[i] < 1:
            pool.append(i)
        while len(pool) == 3 or len(pool) == 2 and sizes[pool[0]] == sizes[pool[1]]:
            way = [1.0, -1.0, 0.0][: len(pool)]
            if len({sizes[k] for k in pool}) > 1:
                a, b, c = (sizes[k] for k in pool)
                way = [c - b, a - c, b - a]
            ahead = min(((1 - out[k]) if w > 0 else out[k]) / abs(w) for k, w in zip(pool, way) if w)
            back = min((out[k] if w > 0 else (1 - out[k])) / abs(w) for k, w in zip(pool, way) if w)
            step = ahead if draw * (ahead + back) < back else -back
            for k, w in zip(pool, way):
                out[k] += step * w
                if out[k] < 1e-9 or out[k] > 1 - 1e-9:
                    out[k] = float(round(out[k]))
            pool = [k for k in pool if 0 < out[k] < 1]
            draw = draw * 7919.0 % 1.0
    if land:
        last = [k for k in [*pool, *sorted(held)] if 0 < out[k] < 1]
        took = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        size, chance = np.array([sizes[k] for k in last]), np.array([out[k] for k in last])
        # A document too many or too few counts as a hundredth of a mean size.
        off = np.abs((took - chance) @ size) + np.abs((took - chance).sum(axis=1)) * size.sum() / max(1, len(last)) / 100
        for k, taken in zip(last, took[np.argmin(off)]):
            out[k] = float(taken)
    return out


def _settle_block(land: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "draw", "id"], ascending=[False, True, True])
        chances = settle(block["size"].tolist(), block["chance"].tolist(), block["draw"].tolist(), land)
        return block.assign(chance=chances)

    return run


def mix_documents(
    docs: DataFrame,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """How often to take each document: its id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` defaults to the number of words (0 for NULL and empty texts).
    Copies run from 0 to ``MAX_COPIES``. The draws come from a hash of the id, so reruns
    agree. Rows with equal ids are decided one by one. A source whose documents are all
    empty has target 0. Other columns of ``docs`` are not read.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), (word_count(text_col) if size is None else size).alias("size")
    )
    rows = stored(rows, "mix-sizes")
    sources = stored(source_targets(rows), "mix-sources")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    open_rows = rows.join(sources, rows.source.eqNullSafe(sources.source)).select(
        "id",
        rows.source,
        "size",
        "source_size",
        "target",
        "docs",
        F.floor(times).alias("sure"),
        (times - F.floor(times)).alias("chance"),
        (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("draw"),
    )
    most = sources.agg(F.max("docs")).first()[0] or 0  # of documents in a source
    settled = []
    while True:
        # Each block leaves two open chances at most, so a source with n rows
        # comes back with 2 n / BLOCK_ROWS.
        last = most <= BLOCK_ROWS
        blocks = F.ceil(F.col("docs") / BLOCK_ROWS)
        block = F.pmod(F.xxhash64(F.lit(seed + 1), "id", "size"), blocks)
        schema = open_rows.schema
        done = open_rows.groupBy("source", block.alias("block")).applyInPandas(_settle_block(last), schema)
        done = stored(done, "mix-settled")
        if last:
            settled.append(done)
            break
        settled.append(done.where("chance IN (0, 1)"))
        open_rows = done.where("chance NOT IN (0, 1)").withColumn("docs", 2 * blocks)
        most = 2 * math.ceil(most / BLOCK_ROWS)
    all_rows = settled[0]
    for more in settled[1:]:
        all_rows = all_rows.unionByName(more)
    copies = (F.col("sure") + F.col("chance")).cast("int")
    return all_rows.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document's row as often as it is taken, all columns kept.

    Rows with equal ids, or without one, are taken one by one, each as often as planned for a row of its source and size.
    """
    mixed = mix_documents(docs, id_col=id_col, text_col=text_col, source_col=source_col)
    mixed = mixed.select(F.col(id_col).alias("id"), "source", "size", "copies")
    counts = mixed.groupBy("id").agg(F.count("*").alias("n"), F.max("copies").alias("copies"))
    counts = stored(counts.where("n > 1 OR id IS NULL OR copies > 0"), "mix-copies")
    shared = counts.where("n > 1 OR id IS NULL").select(F.col("id").alias("shared"))
    # A whole row travels as one column, so that no name in it can clash.
    rows = docs.select(F.col(id_col).alias("own"), F.struct("*").alias("doc"))
    taken = rows.join(counts.where("n = 1 AND id IS NOT NULL"), F.col("own") == F.col("id")).select("doc", "copies")
    if not shared.isEmpty():
        # Rows that share an id are matched with their plans by source, size and number.
        alike = ["id", "source", "size"]
        plans = mixed.join(shared, F.col("id").eqNullSafe(F.col("shared")), "left_semi")
        plans = plans.withColumn("n", F.row_number().over(Window.partitionBy(*alike).orderBy("copies")))
        own = docs.select(
            F.col(id_col).alias("own"), F.col(source_col).alias("own_source"), word_count(text_col).alias("own_size"), F.struct("*").alias("doc")
        ).join(shared, F.col("own").eqNullSafe(F.col("shared")), "left_semi")
        order = Window.partitionBy("own", "own_source", "own_size").orderBy(F.xxhash64("doc"))
        own = own.withColumn("own_n", F.row_number().over(order))
        same = [F.col(f"own_{c}" if c != "id" else "own").eqNullSafe(F.col(c)) for c in alike]
        taken = taken.unionByName(own.join(plans, [*same, F.col("own_n") == F.col("n")]).where("copies > 0").select("doc", "copies"))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mix_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
