"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this fraction of all rows, so there are at most as many hot keys as its inverse.
HOT = 0.001


def spread_join(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """Inner join of ``many`` rows with the one row of ``one`` that has their ``key``.

    The rows of a hot key are dealt over as many tasks as they would fill, and each gets a copy of its row
    of ``one``. Both inputs should be stored, as they are read more than once; ``many`` should have no equal rows.
    """
    counts = many.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    # At most 1 / HOT rows, whatever the data.
    hot = F.broadcast(
        counts.where(F.col("count") > HOT * total).select(key, F.ceil(F.col("count") / F.lit(HOT * total)).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    left = many.join(hot, key, "left").withColumn("part", F.pmod(F.xxhash64(*many.columns), parts)).drop("parts")
    right = one.join(hot, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    return left.join(right, [key, "part"]).drop("part")
