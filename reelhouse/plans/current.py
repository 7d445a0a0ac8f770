"""Current-state tables: the latest delivered version of each rental and customer.

The rental feed delivers a rental at checkout and again after the return, and
sometimes repeats rows exactly; the customer feed is a change log. Reports
count rentals, not deliveries, so they start from these current-state views.

Merging is by key with "later ``last_update`` wins" and a total tie-break, so
the result does not depend on batch split or order and merging the same batch
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.aggregates import latest_version
from reelhouse.sinks.stored import StoredTable
from reelhouse.sources.tables import parquet_sources


def rental_version_order() -> list[str]:
    """Version order of rental rows: the latest delivery, then a filled return
    date (NULL ranks lowest), then the later return date."""
    return ["last_update", "return_date"]


VERSION_COLUMNS = ("rental_id", "last_update", "return_date")


def build_rental_current(rental: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per rental id: its latest delivered version, all columns as stored.

    With ``columns``, only those (plus the id and the version-order columns)
    are carried, so the scan reads and the shuffle moves nothing else.
    """
    if columns is not None:
        keep = list(dict.fromkeys([*VERSION_COLUMNS, *columns]))
        rental = rental.select(*keep)
    return latest_version(rental, "rental_id", rental_version_order())


def build_renter_current(renter: DataFrame) -> DataFrame:
    """One row per customer id: its latest delivered version."""
    return latest_version(renter, "customer_id", ["last_update"])


def merge_rental_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-state rental table after merging one delivered batch."""
    rows = batch if current is None else current.unionByName(batch)
    return build_rental_current(rows)


def merge_renter_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-state customer table after merging one delivered batch."""
    rows = batch if current is None else current.unionByName(batch)
    return build_renter_current(rows)


def rental_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered rental rows into the stored current-state rental table."""
    table = StoredTable.of_source(spark, "rental_current", source_dir, merge_rental_batch)
    return table.absorb(parquet_sources(spark, source_dir)["rental"])


def renter_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivered customer rows into the stored current-state customer table."""
    table = StoredTable.of_source(spark, "renter_current", source_dir, merge_renter_batch)
    return table.absorb(parquet_sources(spark, source_dir)["renter"])


RENTAL_CURRENT_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY rental_id
    ORDER BY last_update DESC, (return_date IS NOT NULL) DESC, return_date DESC NULLS LAST,
             rental_date DESC, inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST,
             staff_id DESC NULLS LAST) AS rn
  FROM rental) ranked
WHERE rn = 1
"""

RENTER_CURRENT_SQL = """
SELECT customer_id, store_id, first_name, last_name, email, address_id, activebool, create_date,
       last_update, active
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn
  FROM renter) ranked
WHERE rn = 1
"""
