"""The nightly full refresh and the single-table load jobs.

``refresh_star`` rebuilds the six warehouse tables from the sources:

1. the date dimension is published first, so a NULL ``rental_date`` stops the
   run before any other table is touched;
2. the other four dimensions are published concurrently (independent Spark
   jobs submitted from separate threads);
3. the fact is built from the dimension rows as written (read back from the
   warehouse) and published last.

Each table is written whole before its name points to the new rows (see
``Warehouse.publish``), so a run that stops part way leaves every final table
either old or new, never half written. Every table notes the run that wrote it,
by which the next run tells what a stopped one has left; it rewrites all six and
ends as one clean run would. The sources are deterministic functions of their
input, so two runs over unchanged sources leave identical tables.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.star import FACT_RENTAL_SQL, build_dimensions, build_fact_rental, build_star
from reelhouse.sinks.writes import Warehouse, default_warehouse, write_to_schema
from reelhouse.sources.tables import Sources, parquet_sources

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_customer", "dim_staff", "dim_store", "dim_film", "dim_date", "fact_rental")
DIMENSION_ORDER = ("dim_date", "dim_customer", "dim_staff", "dim_store", "dim_film")


def new_table_name(prefix: str) -> str:
    """A table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_counts(warehouse: Warehouse, tables=STAR_TABLES) -> DataFrame:
    """(table_name, row_count) for the given tables, counted from what is stored."""
    counts = None
    for t in tables:
        c = warehouse.read(t).groupBy().count().select(F.lit(t).alias("table_name"), F.col("count").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def left_by_stopped_run(warehouse: Warehouse) -> list[str]:
    """Staging tables, and dimensions from a later run than the fact, which every refresh writes last."""
    whole = warehouse.run_of("fact_rental")
    runs = {t: warehouse.run_of(t) for t in DIMENSION_ORDER}
    return [*warehouse.leftovers(), *(t for t, run in runs.items() if run and run != whole)]


def refresh_star(src: Sources, warehouse: Warehouse) -> DataFrame:
    """Replace the six star tables from ``src``; returns the stored row counts."""
    warehouse.ensure_schema()
    stale = left_by_stopped_run(warehouse)
    if stale:
        log.warning("rewriting tables left by a stopped refresh: %s", ", ".join(stale))
    run = uuid.uuid4().hex
    dims = build_dimensions(src)
    first, *rest = DIMENSION_ORDER
    warehouse.publish(first, dims[first], run)
    with ThreadPoolExecutor(max_workers=len(rest)) as pool:
        for done in [pool.submit(warehouse.publish, name, dims[name], run) for name in rest]:
            done.result()
    written = {name: warehouse.read(name) for name in DIMENSION_ORDER}
    fact = build_fact_rental(
        src["rental"],
        src["inventory"],
        written["dim_date"],
        written["dim_film"],
        written["dim_staff"],
        written["dim_store"],
    )
    warehouse.publish("fact_rental", fact, run)
    return table_counts(warehouse)


def star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly full refresh of the six warehouse tables in schema ``dssa``."""
    return refresh_star(parquet_sources(spark, source_dir), default_warehouse(spark))


def star_refresh_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun a refresh that may have stopped part way; ends as one clean run.

    All tables of the stopped run, published or not, are reported, and every
    final table is rewritten whole, so no old row survives and none is
    written twice.
    """
    return refresh_star(parquet_sources(spark, source_dir), default_warehouse(spark))


# --- single-table loads of the customer dimension -------------------------------


def write_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``dssa.dim_customer`` with the built customer dimension and read it back."""
    wh = default_warehouse(spark)
    dims = build_dimensions(parquet_sources(spark, source_dir))
    return write_to_schema(spark, dims["dim_customer"], wh.schema, "dim_customer", "replace", wh.location)


def write_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the customer dimension twice to a new warehouse table and read it back.

    The first append creates the table; the second adds every row again
    without merging or deduplicating.
    """
    dim = build_dimensions(parquet_sources(spark, source_dir))["dim_customer"]
    wh, table = default_warehouse(spark), new_table_name("dim_customer_appended")
    for _ in range(2):
        stored = write_to_schema(spark, dim, wh.schema, table, "append", wh.location)
    return stored


def write_fail_if_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a new customer-dimension table in the warehouse, refusing to touch an existing one."""
    dim = build_dimensions(parquet_sources(spark, source_dir))["dim_customer"]
    wh = default_warehouse(spark)
    return write_to_schema(spark, dim, wh.schema, new_table_name("dim_customer_created"), "fail", wh.location)


def write_to_schema_dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the film dimension as ``dssa.dim_film``, creating the schema when absent."""
    wh = default_warehouse(spark)
    dims = build_dimensions(parquet_sources(spark, source_dir))
    return write_to_schema(spark, dims["dim_film"], wh.schema, "dim_film", "replace", wh.location)


# --- summary beside the fact --------------------------------------------------------


def build_fact_rental_store_daily(fact: DataFrame) -> DataFrame:
    """Counted rentals and distinct customers per store and day of the fact."""
    return fact.groupBy("sk_store", "sk_date").agg(
        F.sum("count_rentals").alias("rentals"), F.countDistinct("sk_customer").alias("customers")
    )


def fact_rental_store_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact, publish the per-store daily summary beside it in ``dssa`` and read it back."""
    wh = default_warehouse(spark)
    wh.ensure_schema()
    fact = build_star(parquet_sources(spark, source_dir)).fact_rental
    wh.publish("fact_rental_store_daily", build_fact_rental_store_daily(fact))
    return wh.read("fact_rental_store_daily")


def _star_counts_sql() -> str:
    from reelhouse.plans import star

    parts = {
        "dim_customer": star.DIM_CUSTOMER_SQL,
        "dim_staff": star.DIM_STAFF_SQL,
        "dim_store": star.DIM_STORE_SQL,
        "dim_film": star.DIM_FILM_SQL,
        "dim_date": star.DIM_DATE_SQL,
        "fact_rental": star.FACT_RENTAL_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM ({sql}) t" for t, sql in parts.items()
    )


# Row counts of the six tables a refresh writes.
STAR_REFRESH_SQL = _star_counts_sql()

FACT_RENTAL_STORE_DAILY_SQL = f"""
SELECT sk_store, sk_date, sum(count_rentals) AS rentals, count(DISTINCT sk_customer) AS customers
FROM ({FACT_RENTAL_SQL}) f GROUP BY 1, 2
"""

__all__ = [
    "STAR_TABLES",
    "default_warehouse",
    "refresh_star",
    "star_refresh",
    "star_refresh_resume",
    "write_append",
    "write_fail_if_exists",
    "write_replace",
    "write_to_schema_dim_film",
    "fact_rental_store_daily",
]
