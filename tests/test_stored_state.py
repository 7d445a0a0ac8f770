"""Stored tables after a run that stopped at an awkward moment."""

import os

from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.plans import incremental
from reelhouse.plans.star import FACT_RENTAL_SQL
from reelhouse.sinks.upserts import KeyedUpsertSink
from reelhouse.sources.declared import SOURCE_TABLES
from reelhouse.sources.tables import FrameSources, parquet_sources
from reelhouse.streaming import rentals
from tests.oracle import assert_same_rows, duck


def test_compaction_stopped_half_way(spark, tmp_path):
    sink = KeyedUpsertSink(spark, str(tmp_path / "s"), ["k"])
    sink.write_batch(spark.range(10).select(F.col("id").alias("k"), F.lit(1).alias("v")), 0)
    sink.write_batch(spark.range(3).select(F.col("id").alias("k"), F.lit(2).alias("v")), 1)
    # A base of which only one group was written.
    half = f"{sink.base_path}/upto=1"
    spark.createDataFrame([(0, 2)], "k long, v int").write.parquet(half)
    os.remove(f"{half}/_SUCCESS")
    for _ in range(2):
        assert sorted(map(tuple, sink.read().collect())) == [(k, 2 if k < 3 else 1) for k in range(10)]
        sink.compact()


def test_components_of_a_long_chain(spark):
    order = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(edges.unionByName(spark.createDataFrame([(7000, 7001), (8000, 8000)], edges.schema)))
    found = {r.node: r.component for r in got.collect()}
    assert found == {**dict.fromkeys(order, 1), 7000: 7000, 7001: 7000, 8000: 8000}


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    folder = str(tmp_path / "rental.parquet")
    spark.read.parquet(f"{sf0001}/rental.parquet").repartitionByRange(5, "last_update").write.parquet(folder)
    src = parquet_sources(spark, sf0001)
    size = max(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder))
    stream = rentals.rental_stream(spark, folder, batch_size=2 * size)
    got = rentals.run_fact_stream(stream, src, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert_same_rows(got, duck(sf0001, FACT_RENTAL_SQL))


def test_touched_months_without_rows_are_emptied(spark, sf0001, tmp_path):
    src, path = parquet_sources(spark, sf0001), str(tmp_path / "fact")
    incremental.write_fact_by_month(incremental.fact_for_rentals(src, src["rental"]), path, "errorifexists")
    tables = {t: src[t] for t in SOURCE_TABLES}
    gone = FrameSources(spark, {**tables, "staff": src["staff"].where("false")})
    months = incremental.overwrite_touched_months(gone, path, incremental.RECENT_CUTOFF)
    left = incremental.read_fact_by_month(spark, path)
    assert months and left.count() > 0
    assert left.where((F.col("sk_date") / 100).cast("int").isin([m.year * 100 + m.month for m in months])).count() == 0
