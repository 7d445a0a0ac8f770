"""Removing the personal data of customers who no longer rent.

Ids, stores and dates stay, so that every count of rentals and customers remains as it was.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.sinks.writes import Warehouse, default_warehouse
from reelhouse.sources.tables import parquet_sources

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "address_id")

#: Customers who neither rented nor signed up since this day lose their personal data.
ACTIVE_SINCE = date(2025, 1, 1)


def active_customers(renter: DataFrame, rc: DataFrame, since: date = ACTIVE_SINCE) -> DataFrame:
    """Ids of the customers who rented or signed up on or after ``since``, once each."""
    renting = rc.where(F.col("rental_date") >= F.lit(since)).select("customer_id")
    return renting.union(renter.where(F.col("create_date") >= F.lit(since)).select("customer_id")).distinct()


def clear_columns(rows: DataFrame, key: str, columns: tuple[str, ...], active: DataFrame) -> DataFrame:
    """``rows`` with NULL in ``columns`` wherever ``key`` is not among the ``active`` customer ids."""
    known = active.select(F.col("customer_id").alias("active_id"))
    kept = F.col("active_id").isNotNull()
    return rows.join(known, rows[key] == known["active_id"], "left").select(
        *(F.when(kept, F.col(c)).alias(c) if c in columns else c for c in rows.columns)
    )


def build_retained_records(renter: DataFrame, active: DataFrame) -> DataFrame:
    """Every version of every customer record once, without personal data where the customer isn't active."""
    return clear_columns(renter.dropDuplicates(["customer_id", "last_update"]), "customer_id", PERSONAL_COLUMNS, active)


def replace_without_trace(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Publish ``rows`` as ``table`` and overwrite the files of its former rows too."""
    run = warehouse.run_of(table) or ""
    warehouse.publish(table, rows, run)
    # A publish leaves the previous files in place; the second one writes over them.
    warehouse.publish(table, warehouse.read(table), run)


def customer_data_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer records without the personal data of former customers, and read them back.

    The same customers lose their name and email in the stored customer dimension, if there is one.
    """
    src, warehouse = parquet_sources(spark, source_dir), default_warehouse(spark)
    warehouse.ensure_schema()
    active = active_customers(src["renter"], build_rental_current(src["rental"], ["rental_date", "customer_id"]))
    replace_without_trace(warehouse, "customer_records", build_retained_records(src["renter"], active))
    if warehouse.exists("dim_customer"):
        cleared = clear_columns(warehouse.read("dim_customer"), "sk_customer", ("name", "email"), active)
        replace_without_trace(warehouse, "dim_customer", cleared.distinct())
    return warehouse.read("customer_records")


CUSTOMER_DATA_RETENTION_SQL = f"""
WITH active AS (
  SELECT customer_id FROM ({RENTAL_CURRENT_SQL}) rc WHERE rental_date >= TIMESTAMP '2025-01-01'
  UNION
  SELECT customer_id FROM renter WHERE create_date >= DATE '2025-01-01')
SELECT DISTINCT r.customer_id, store_id,
       CASE WHEN a.customer_id IS NOT NULL THEN first_name END AS first_name,
       CASE WHEN a.customer_id IS NOT NULL THEN last_name END AS last_name,
       CASE WHEN a.customer_id IS NOT NULL THEN email END AS email,
       CASE WHEN a.customer_id IS NOT NULL THEN address_id END AS address_id,
       activebool, create_date, last_update, r.active
FROM renter r LEFT JOIN active a ON r.customer_id = a.customer_id
"""
