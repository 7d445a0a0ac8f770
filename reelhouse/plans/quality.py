"""Data-quality jobs: quarantining broken rental rows and profiling the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import fresh_dir
from reelhouse.sinks.writes import write_folder
from reelhouse.sources.declared import SOURCE_TABLES
from reelhouse.sources.tables import Sources, parquet_sources

# Quarantine checks on delivered rental rows, in the order they are applied.
QUARANTINE_REASONS = (
    "null_customer",
    "null_inventory",
    "null_staff",
    "unknown_inventory",
    "unknown_customer",
    "unknown_staff",
    "return_before_rental",
)


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(F.col(column).alias(f"__{flag}")).distinct().withColumn(flag, F.lit(True))


def build_rental_checks(rental: DataFrame, inventory: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
    """Every rental row with ``reason``: its first failed check, NULL when clean.

    Existence is tested with left joins against the distinct keys of each
    lookup table, so a row never multiplies.
    """
    inv = _known(inventory, "inventory_id", "inv_known")
    cust = _known(renter, "customer_id", "cust_known")
    clerk = _known(staff, "staff_id", "staff_known")
    joined = (
        rental.join(inv, rental["inventory_id"] == inv["__inv_known"], "left")
        .join(cust, rental["customer_id"] == cust["__cust_known"], "left")
        .join(clerk, rental["staff_id"] == clerk["__staff_known"], "left")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("inventory_id").isNull(), "null_inventory")
        .when(F.col("staff_id").isNull(), "null_staff")
        .when(F.col("inv_known").isNull(), "unknown_inventory")
        .when(F.col("cust_known").isNull(), "unknown_customer")
        .when(F.col("staff_known").isNull(), "unknown_staff")
        .when(F.col("return_date") < F.col("rental_date"), "return_before_rental")
    )
    return joined.select(*[rental[c] for c in rental.columns], reason.alias("reason"))


def quarantine_rentals(src: Sources, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the checked rental rows to ``path`` in one pass; returns the clean table and the quarantine.

    Both are read back from their own partition of ``path``, whose ``broken``
    is false or true. Quarantined rows have their reason.
    """
    checked = build_rental_checks(src["rental"], src["inventory"], src["renter"], src["staff"])
    checked = checked.withColumn("broken", F.col("reason").isNotNull())
    write_folder(checked, path, "replace", partition_by=["broken"])
    stored = src.spark.read.schema(checked.schema).parquet(path)
    return stored.where("NOT broken").drop("broken", "reason"), stored.where("broken").drop("broken")


def rental_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split delivered rental rows into a clean table and a quarantine with reasons."""
    clean, quarantine = quarantine_rentals(parquet_sources(spark, source_dir), fresh_dir(spark, "rental_quality"))
    return quarantine


RENTAL_QUARANTINE_SQL = """
SELECT r.*, CASE
  WHEN r.customer_id IS NULL THEN 'null_customer'
  WHEN r.inventory_id IS NULL THEN 'null_inventory'
  WHEN r.staff_id IS NULL THEN 'null_staff'
  WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_inventory'
  WHEN r.customer_id NOT IN (SELECT customer_id FROM renter) THEN 'unknown_customer'
  WHEN r.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff'
  WHEN r.return_date < r.rental_date THEN 'return_before_rental'
END AS reason
FROM rental r
WHERE r.customer_id IS NULL OR r.inventory_id IS NULL OR r.staff_id IS NULL
   OR r.inventory_id NOT IN (SELECT inventory_id FROM inventory)
   OR r.customer_id NOT IN (SELECT customer_id FROM renter)
   OR r.staff_id NOT IN (SELECT staff_id FROM staff)
   OR r.return_date < r.rental_date
"""


# --- source profile -------------------------------------------------------------


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, row_count, null_count, distinct_count, duplicate_keys) per column.

    Each column is read by itself and its values are counted with a partial
    step, so the table is read once in all and no row is copied. Repeated
    values are counted for the first column, the key. Values compare exactly,
    lists element by element.
    """
    profile = None
    for c in df.columns:
        values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = F.col("value").isNotNull()
        repeated = F.count_if(known & (F.col("n") > 1)) if c == df.columns[0] else F.lit(None).cast("bigint")
        column = values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
            F.count_if(known).alias("distinct_count"),
            repeated.alias("duplicate_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
        profile = column if profile is None else profile.unionByName(column)
    return profile


def build_source_quality_report(src: Sources) -> DataFrame:
    """Column profiles of all ten source tables as read, one union of per-table aggregations."""
    out = None
    for t in SOURCE_TABLES:
        p = profile_table(t, src.raw(t))
        out = p if out is None else out.unionByName(p)
    return out


def source_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the ten sources."""
    return build_source_quality_report(parquet_sources(spark, source_dir))
