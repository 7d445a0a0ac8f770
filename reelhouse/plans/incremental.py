"""Keeping the stored rental fact current without full rebuilds.

Two strategies:

* ``fact_store`` adds the counts of rental rows that arrived after the stored
  high-water mark to the stored groups. The merged groups and the new mark are
  published in one step, so a stopped run is simply rerun.
* ``overwrite_touched_months`` keeps the fact in one folder per month and
  recomputes, over all rental rows, only the months that recently arrived rows
  fall in; Spark's dynamic partition overwrite replaces exactly those folders
  and leaves every other month's files as they were.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import month_start
from reelhouse.plans.star import FACT_KEYS, build_dimensions, build_fact_rental
from reelhouse.session import source_tag, work_dir
from reelhouse.sinks.stored import StoredTable
from reelhouse.sinks.writes import Warehouse, default_warehouse
from reelhouse.sources.tables import Sources, parquet_sources

MONTH_COLUMN = "fact_month"
RECENT_CUTOFF = "2025-12-01 00:00:00"


def fact_for_rentals(src: Sources, rental: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """The fact's groups and counts for the given rental rows, with full dimensions."""
    dims = dims or build_dimensions(src)
    return build_fact_rental(
        rental, src["inventory"], dims["dim_date"], dims["dim_film"], dims["dim_staff"], dims["dim_store"]
    )


def add_counts(stored: DataFrame | None, increments: DataFrame) -> DataFrame:
    """Stored groups with the increments' counts added; new groups inserted."""
    if stored is None:
        return increments
    return stored.unionByName(increments).groupBy(*FACT_KEYS).agg(F.sum("count_rentals").alias("count_rentals"))


def fact_store(warehouse: Warehouse, table: str, src: Sources) -> StoredTable:
    """The rental fact as a table that new rental rows of ``src`` are counted into."""
    return StoredTable(warehouse, table, lambda stored, rental: add_counts(stored, fact_for_rentals(src, rental)))


def fact_rental_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add rental rows that arrived since the last run to the stored fact and read it back."""
    src = parquet_sources(spark, source_dir)
    table = f"fact_rental_incremental_of_{source_tag(source_dir)}"
    return fact_store(default_warehouse(spark), table, src).catch_up(src["rental"])


# --- month-partitioned overwrite ------------------------------------------------------


def _month_of(sk_date: F.Column) -> F.Column:
    return (sk_date / 100).cast("int")


def write_fact_by_month(fact: DataFrame, path: str, mode: str, only_written_months: bool = False) -> None:
    """Store the fact with one folder per month of ``sk_date`` (``fact_month=yyyymm``).

    Rows are range-partitioned by (month, customer) before writing: each task
    writes few month folders, yet a month holding a large share of the rows is
    split over several tasks instead of one. With ``only_written_months`` an overwrite replaces
    just the month folders present in ``fact`` (dynamic partition overwrite).
    """
    writer = (
        fact.withColumn(MONTH_COLUMN, _month_of(F.col("sk_date")))
        .repartitionByRange(MONTH_COLUMN, "sk_customer")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if only_written_months else "static")
        .partitionBy(MONTH_COLUMN)
    )
    writer.parquet(path)


def touched_months(rental: DataFrame, cutoff: str) -> list[date]:
    """First days of the months holding the ``rental_date`` of rows that arrived at or after ``cutoff``.

    A short list (at most one entry per calendar month), gathered on the
    driver to steer the rewrite.
    """
    recent = rental.where(F.col("last_update") >= F.lit(cutoff).cast("timestamp_ntz"))
    return sorted(r[0] for r in recent.select(month_start("rental_date")).distinct().collect())


def overwrite_touched_months(src: Sources, path: str, cutoff: str) -> list[date]:
    """Recompute and replace the month folders that recent rows touch; returns those months."""
    months = touched_months(src["rental"], cutoff)
    if not months:
        return months
    ts = F.col("rental_date")
    in_months = None
    for m in months:
        nxt = date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        cond = (ts >= F.lit(m.isoformat()).cast("timestamp_ntz")) & (ts < F.lit(nxt.isoformat()).cast("timestamp_ntz"))
        in_months = cond if in_months is None else in_months | cond
    fact = fact_for_rentals(src, src["rental"].where(in_months)).persist()
    write_fact_by_month(fact, path, "overwrite", only_written_months=True)
    # An overwrite replaces only months that have rows; a month that lost all of them is emptied by itself.
    left = {r[0] for r in fact.select(_month_of(F.col("sk_date"))).distinct().collect()}
    for month in {m.year * 100 + m.month for m in months} - left:
        fact.where("false").write.mode("overwrite").parquet(f"{path}/{MONTH_COLUMN}={month}")
    fact.unpersist()
    return months


def read_fact_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact read back with the fact's own columns."""
    return spark.read.parquet(path).drop(MONTH_COLUMN)


def fact_rental_month_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the months of the month-partitioned fact touched by rows arriving since the cutoff.

    The store is first written in full by a complete build when it does not
    exist yet; the stored fact is then read back.
    """
    src = parquet_sources(spark, source_dir)
    path = work_dir(spark, "by_month", source_tag(source_dir), spark.sparkContext.applicationId, "fact_rental")
    try:
        spark.read.parquet(path)
    except AnalysisException:
        write_fact_by_month(fact_for_rentals(src, src["rental"]), path, "errorifexists")
    overwrite_touched_months(src, path, RECENT_CUTOFF)
    return read_fact_by_month(spark, path)
