"""Deduplication, counting and latest-version selection.

All of these aggregate in two phases (a partial aggregate before the shuffle
and a final one after it), so a key that holds a large share of the rows is
reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, NULLs counting as equal."""
    return df.distinct()


def group_count(
    df: DataFrame, keys: Sequence[str], column: str, alias: str, *, ordered: bool = False
) -> DataFrame:
    """Count non-NULL ``column`` values per key, under the name ``alias``.

    Rows with a NULL in any key are dropped before grouping. With ``ordered``
    the groups come back in ascending key order (a global range-partitioned
    sort, so it scales past one task).
    """
    keys = list(keys)
    counted = df.dropna(subset=keys).groupBy(*keys).agg(F.count(column).alias(alias))
    return counted.orderBy(*keys) if ordered else counted


def group_count_ordered(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """``group_count`` with the groups in ascending key order."""
    return group_count(df, keys, column, alias, ordered=True)


def latest_version(df: DataFrame, key: str, order: Sequence[str], *over_all: Column) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    ``over_all`` are named aggregates over all versions of a key, added as
    further columns.

    ``order`` lists the ranking columns, most significant first (NULL ranks
    lowest). Ties on all of them are broken by the remaining columns, so
    the result never depends on input order or batch split and re-merging the
    same rows changes nothing.

    Implemented as ``max`` over a struct: one shuffle by ``key`` with a
    map-side partial step, so repeated copies of a row collapse before the
    shuffle however many there are. A struct buffer makes Spark aggregate by
    sorting, which spills to disk rather than running out of memory.
    """
    rest = [c for c in df.columns if c != key]
    ranked = F.struct(*order, *[c for c in rest if c not in order])
    best = df.groupBy(key).agg(F.max(ranked).alias("__best"), *over_all)
    return best.select("*", *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns, *best.columns[2:])


def dense_ids(rows: DataFrame, col: str, name: str, parts: int = 1024) -> DataFrame:
    """(``col``, ``name``): the distinct non-NULL values of ``col``, numbered from 0 without gaps.

    Values are numbered within hash parts, and each part is shifted by the sizes of those before it, so no
    task orders all of them.
    """
    values = rows.select(col).where(F.col(col).isNotNull()).distinct()
    values = values.withColumn("part", F.pmod(F.xxhash64(col), F.lit(parts)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("part").agg(F.count("*").alias("held"))
    shifts = sizes.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(col)) - 1
    numbered = values.withColumn("place", place).join(shifts, "part")
    return numbered.select(col, (F.col("place") + F.col("shift")).cast("int").alias(name))
