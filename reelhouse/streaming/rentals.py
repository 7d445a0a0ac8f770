"""Streaming jobs over the rental feed.

The rental table is read as an unbounded stream of files in arrival order.
Lookups (copies, films, staff, stores) are static DataFrames joined to each
micro-batch. Running results live in Spark's state store, checkpointed with
the query's progress, and each micro-batch's changed groups go to a keyed
upsert sink; a query stopped at any point and started again from its
checkpoint ends with the same result, no row lost or counted twice.

No watermark is set: rows may arrive any time after the event, and every late
row still counts in its own group, so the state keeps every group. For large
state use the RocksDB state store provider (see ``reelhouse.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date
from reelhouse.plans.star import FACT_KEYS, build_dimensions, build_fact_rental
from reelhouse.session import source_tag, work_dir
from reelhouse.sinks.files import is_folder
from reelhouse.sinks.upserts import KeyedUpsertSink
from reelhouse.sources.declared import declared_schema
from reelhouse.sources.tables import Sources, parquet_sources

#: Bytes of files that one micro-batch takes.
BATCH_SIZE = 64 << 30

DAILY_STORE_KEYS = ("rental_day", "store_id")


def rental_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """The rental files under ``path`` (a folder or one file) as a stream with the declared schema, oldest file first.

    A micro-batch takes files of about ``batch_size`` bytes together, or ``files_per_batch`` files if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", batch_size)
    reader = spark.readStream.schema(declared_schema("rental")).option(*limit)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream reads folders only: a single file is picked out of its own.
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(counts: DataFrame, sink: KeyedUpsertSink, checkpoint: str) -> None:
    """Process everything available, then fold the run's batches into the
    sink's base so later reads start from one folder."""
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    sink.compact()


def run_fact_stream(stream: DataFrame, src: Sources, sink_path: str, checkpoint: str) -> DataFrame:
    """Process every rental row available in ``stream`` into the fact sink; returns the sink's rows."""
    dims = build_dimensions(src)
    counts = build_fact_rental(
        stream, src["inventory"], dims["dim_date"], dims["dim_film"], dims["dim_staff"], dims["dim_store"]
    )
    sink = KeyedUpsertSink(src.spark, sink_path, FACT_KEYS)
    _run(counts, sink, checkpoint)
    return sink.read()


def rental_stream_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the rental fact current from the rental table read as a stream."""
    state = work_dir(spark, "streams", source_tag(source_dir), "fact_rental")
    stream = rental_stream(spark, f"{source_dir}/rental.parquet")
    return run_fact_stream(stream, parquet_sources(spark, source_dir), f"{state}/sink", f"{state}/checkpoint")


def daily_store_counts(stream: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct rental ids per checkout day and copy's store.

    The stream is deduplicated on (rental id, day, store) in the state store,
    so repeats and second versions count once; late rows land in their own day.
    """
    located = stream.join(inventory.select("inventory_id", "store_id"), "inventory_id", "inner").select(
        "rental_id", calendar_date("rental_date").alias("rental_day"), "store_id"
    )
    return (
        located.dropDuplicates(["rental_id", "rental_day", "store_id"])
        .groupBy(*DAILY_STORE_KEYS)
        .agg(F.count(F.lit(1)).alias("rentals"))
    )


def run_daily_store_stream(stream: DataFrame, inventory: DataFrame, sink_path: str, checkpoint: str) -> DataFrame:
    """Process every rental row available in ``stream`` into the daily store sink; returns the sink's rows."""
    sink = KeyedUpsertSink(stream.sparkSession, sink_path, DAILY_STORE_KEYS)
    _run(daily_store_counts(stream, inventory), sink, checkpoint)
    return sink.read()


def rental_stream_daily_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming count of distinct rentals per checkout day and store."""
    state = work_dir(spark, "streams", source_tag(source_dir), "daily_store")
    stream = rental_stream(spark, f"{source_dir}/rental.parquet")
    inventory = parquet_sources(spark, source_dir)["inventory"]
    return run_daily_store_stream(stream, inventory, f"{state}/sink", f"{state}/checkpoint")


RENTAL_STREAM_DAILY_STORE_SQL = """
SELECT CAST(r.rental_date AS DATE) AS rental_day, i.store_id, count(DISTINCT r.rental_id) AS rentals
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""
