"""Approximate reports: mergeable sketches that answer in one pass.

Distinct customers use HyperLogLog++ (``approx_count_distinct``), duration
quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``), and
heavy hitters use exact per-film counts with a map-side partial aggregation.
Each sketch is built per partition and merged, so no group is ever gathered
in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import hours_between, month_start
from reelhouse.plans.current import build_rental_current
from reelhouse.plans.reports import rentals_with_copy
from reelhouse.sinks.writes import default_warehouse
from reelhouse.sources.tables import parquet_sources

# HyperLogLog++ relative standard deviation; 1% keeps 5% error beyond 4 sigma.
DISTINCT_RSD = 0.01
# percentile_approx accuracy; rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# A heavy hitter takes at least this share of all rentals.
HEAVY_HITTER_SHARE = 0.001


def build_approx_distinct_customers_by_month(rc: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month of checkout, a HyperLogLog++ estimate of the distinct renting customers."""
    return (
        rc.where(F.col("customer_id").isNotNull())
        .groupBy(month_start("rental_date").alias("month_start"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate"))
    )


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renting customers per month (HyperLogLog++)."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_approx_distinct_customers_by_month(rc)


def build_approx_rental_hours_quantiles(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per copy's store: returned rentals and approximate 50th, 90th and 99th percentile hours out."""
    returned = rc.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    hours = hours_between("rental_date", "return_date")
    q = F.percentile_approx(hours, list(QUANTILES), QUANTILE_ACCURACY)
    per_store = rentals_with_copy(returned, inventory).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("returned"), q.alias("q")
    )
    return per_store.select(
        "store_id",
        "returned",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def approx_rental_hours_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile hours out per store."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_approx_rental_hours_quantiles(rc, src["inventory"])


def build_approx_top_films(rc: DataFrame, inventory: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Films holding at least ``share`` of all rentals with a known copy.

    Per-film counts are exact (partial aggregation bounds the shuffle by
    films x partitions, whatever the skew), which is within any stated error.
    The total comes from the same counts, joined on a constant key to the
    single total row.
    """
    per_film = rentals_with_copy(rc, inventory).groupBy("film_id").agg(F.count(F.lit(1)).alias("rentals_estimate"))
    total = per_film.agg(F.sum("rentals_estimate").alias("n")).withColumn("__k", F.lit(1))
    return (
        per_film.withColumn("__k", F.lit(1))
        .join(F.broadcast(total), "__k")
        .where(F.col("rentals_estimate") >= F.col("n") * F.lit(share))
        .select("film_id", "rentals_estimate")
    )


def approx_top_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films taking at least 0.1% of all rentals, with their counts."""
    src = parquet_sources(spark, source_dir)
    return build_approx_top_films(build_rental_current(src["rental"], ["inventory_id"]), src["inventory"])


def max_abs_error(exact: int) -> float:
    """The error allowed for a distinct-count estimate of ``exact``."""
    return max(0.05 * exact, 2.0)


def heavy_hitter_tolerance(n: int) -> int:
    """The count error allowed on a heavy-hitter estimate over ``n`` rentals."""
    return math.ceil(0.0001 * n)


# --- distinct customers of any span of months ----------------------------------------

# Registers of a stored sketch, as a power of two; 2^13 give a relative standard error of about 1%.
SKETCH_SIZE = 13


def customer_sketches(rc: DataFrame) -> DataFrame:
    """(month_start, customers): a mergeable sketch of each month's renting customers."""
    rented = rc.where(F.col("customer_id").isNotNull())
    return rented.groupBy(month_start("rental_date").alias("month_start")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers")
    )


def customers_of_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span between two of the months, from their sketches alone."""
    months = sketches.select("month_start")
    spans = months.withColumnRenamed("month_start", "first_month").join(
        months.withColumnRenamed("month_start", "last_month"), F.col("first_month") <= F.col("last_month")
    )
    inside = spans.join(sketches, F.col("month_start").between(F.col("first_month"), F.col("last_month")))
    return inside.groupBy("first_month", "last_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate")
    )


def active_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of each month's customers, and answer every span of months from what is stored."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    warehouse = default_warehouse(spark)
    warehouse.ensure_schema()
    warehouse.publish("customer_month_sketches", customer_sketches(rc))
    return customers_of_spans(warehouse.read("customer_month_sketches"))
