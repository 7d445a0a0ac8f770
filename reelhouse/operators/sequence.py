"""Ordered-sequence operators per key that stay parallel when one key is huge.

A window partitioned by the key alone sends every row of a key to one task;
with a walk-in account holding a large share of all rentals, that task would
sort a large share of the table. These operators instead order rows inside
(key, time bucket) partitions, summarise each bucket in one or two rows, and
stitch consecutive buckets together with a window over these summaries. Results
are exact.

Buckets are whole calendar periods of the stored local time (``bucket_minutes``,
one day by default), computed from the date and clock fields so that no time
zone is involved. Timestamps are TIMESTAMP_NTZ.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import micros_between

DAY_MINUTES = 1440


def time_bucket(ts: Column, bucket_minutes: int = DAY_MINUTES) -> Column:
    """Index of the ``bucket_minutes``-long period holding ``ts``; increases with ``ts``."""
    minutes = F.unix_date(F.to_date(ts)).cast("long") * DAY_MINUTES + F.hour(ts) * 60 + F.minute(ts)
    return F.floor(minutes / F.lit(bucket_minutes)).cast("long")


def gap_summary(df: DataFrame, key: str, ts: str, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """Per key: ``n`` rows, ``first`` and ``last`` time, and ``max_gap_us``, the
    longest time between consecutive rows (NULL for a single row)."""
    b = "__bucket"
    rows = df.select(key, ts).withColumn(b, time_bucket(F.col(ts), bucket_minutes))
    inner = Window.partitionBy(key, b).orderBy(ts)
    rows = rows.withColumn("__gap", micros_between(F.lag(ts).over(inner), F.col(ts)))
    buckets = rows.groupBy(key, b).agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.max("__gap").alias("__inner_gap"),
    )
    across = Window.partitionBy(key).orderBy(b)
    buckets = buckets.withColumn("__cross_gap", micros_between(F.lag("__last").over(across), F.col("__first")))
    return buckets.groupBy(key).agg(
        F.sum("__n").alias("n"),
        F.min("__first").alias("first"),
        F.max("__last").alias("last"),
        F.greatest(F.max("__inner_gap"), F.max("__cross_gap")).alias("max_gap_us"),
    )


def _joined_spans(spans: DataFrame, by: list[str], first: str, last: str, n: Column, max_gap: timedelta) -> DataFrame:
    """Spans from ``first`` to ``last`` with equal ``by``, joined where no more than ``max_gap`` lies between them.

    Returns ``by``, ``session_start``, ``session_end`` and ``n``, the sum over the joined spans. Each result is
    taken from a session's last row in time order, so the sorted rows need no grouping.
    """
    order = Window.partitionBy(*by).orderBy(first)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.col(first) <= F.lag(last).over(order) + F.lit(max_gap)
    goes_on = F.lead(first).over(order) <= F.col(last) + F.lit(max_gap)
    spans = spans.select(
        "*",
        F.coalesce(~follows, F.lit(True)).alias("__opens"),
        F.coalesce(~goes_on, F.lit(True)).alias("__closes"),
        F.sum(n).over(so_far).alias("__total"),
    )
    spans = spans.select(
        "*",
        F.max(F.when(F.col("__opens"), F.col(first))).over(so_far).alias("session_start"),
        F.max(F.when(F.col("__opens"), F.col("__total") - n)).over(so_far).alias("__before"),
    )
    n_joined = (F.col("__total") - F.col("__before")).alias("n")
    return spans.where("__closes").select(*by, "session_start", F.col(last).alias("session_end"), n_joined)


def sessions(
    df: DataFrame, key: str, ts: str, max_gap_us: int, bucket_minutes: int = DAY_MINUTES
) -> DataFrame:
    """Split each key's rows into sessions: a new one starts when a row comes more
    than ``max_gap_us`` after the previous row. Returns key, ``session_start``,
    ``session_end`` and ``n`` per session; sessions may span buckets. Rows
    without a key or time belong to no session.

    A session can only go on in another bucket if it comes within ``max_gap_us``
    of its bucket's edge. These, at most two per key and bucket, are joined to
    their neighbours by key; all others are complete within their bucket.
    """
    b = "__bucket"
    max_gap = timedelta(microseconds=max_gap_us)
    rows = df.select(key, ts).dropna().withColumn(b, time_bucket(F.col(ts), bucket_minutes))
    local = _joined_spans(rows, [key, b], ts, ts, F.lit(1), max_gap)
    # Null-safe, so that the planner adds no filter for one of the two uses of
    # ``local`` and both read the same shuffled rows.
    in_bucket = lambda t: time_bucket(t, bucket_minutes).eqNullSafe(F.col(b))
    complete = in_bucket(F.col("session_start") - F.lit(max_gap)) & in_bucket(F.col("session_end") + F.lit(max_gap))
    parts = local.where(~complete).withColumnsRenamed({"session_start": "__first", "session_end": "__last", "n": "__n"})
    joined = _joined_spans(parts, [key], "__first", "__last", F.col("__n"), max_gap)
    return local.where(complete).drop(b).unionByName(joined)


def busiest_keys(df: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """The ``most`` keys with the most rows, estimated in one pass that keeps a fixed number of counts.

    Any other key holds at most about one in ``most`` of the rows, so it can stay in one task.
    """
    counts = F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(10 * most))
    top = df.where(F.col(key).isNotNull()).agg(counts.alias("top"))
    return top.select(F.explode("top.item").alias(key))


def max_running_total(
    events: DataFrame,
    key: str,
    ts: str,
    delta: str,
    bucket_minutes: int = DAY_MINUTES,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Per key, the largest running total of ``delta`` over events in time order.

    At equal times, lower deltas apply first (so an end at the instant of a
    start does not overlap it). Returns key and ``max_total``.

    With ``busy``, a table of few keys, only their events are split into time
    buckets. All other keys stay whole and need no stitching. The choice of
    keys changes the cost, never the result.
    """
    b = "__bucket"
    bucket = time_bucket(F.col(ts), bucket_minutes)
    if busy is not None:
        events = events.join(F.broadcast(busy.select(key, F.lit(True).alias("__busy"))), key, "left")
        bucket = F.when(F.col("__busy"), bucket).otherwise(0)
    ev = events.select(key, ts, delta, bucket.alias(b))
    order = Window.partitionBy(key, b).orderBy(ts, delta)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A bucket's last row holds its total and its highest point, so the sorted rows need no grouping in memory.
    ev = ev.withColumn("__total", F.sum(delta).over(running)).withColumn("__last", F.lead(F.lit(1)).over(order).isNull())
    ev = ev.withColumn("__local_max", F.max("__total").over(running))
    buckets = ev.where("__last").select(key, b, "__total", "__local_max")
    across = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("__carried", F.coalesce(F.sum("__total").over(across), F.lit(0)))
    return buckets.groupBy(key).agg(F.max(F.col("__carried") + F.col("__local_max")).alias("max_total"))


def with_next(df: DataFrame, key: str, ts: str, out: str, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """``df`` with ``out``: the next greater-or-equal ``ts`` of the same key in
    time order (NULL for the last row). Rows with equal times follow each other
    in an arbitrary but fixed order, so each still gets the other's time."""
    b = "__bucket"
    rows = df.withColumn(b, time_bucket(F.col(ts), bucket_minutes))
    inner = Window.partitionBy(key, b).orderBy(ts)
    rows = rows.withColumn("__local_next", F.lead(ts).over(inner))
    firsts = rows.groupBy(key, b).agg(F.min(ts).alias("__first"))
    firsts = firsts.withColumn("__next_bucket_first", F.lead("__first").over(Window.partitionBy(key).orderBy(b)))
    joined = rows.join(firsts.select(key, b, "__next_bucket_first"), [key, b])
    return joined.withColumn(out, F.coalesce("__local_next", "__next_bucket_first")).drop(
        b, "__local_next", "__next_bucket_first"
    )
