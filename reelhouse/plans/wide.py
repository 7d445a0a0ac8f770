"""The rental fact with the descriptions of its keys, as one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import date_parts
from reelhouse.operators.joins import broadcast_if_small
from reelhouse.plans.customers import DIM_CUSTOMER_MERGE_SQL, latest_customer_values
from reelhouse.plans.refresh import default_warehouse
from reelhouse.plans.star import (
    DIM_DATE_SQL,
    DIM_FILM_SQL,
    DIM_STAFF_SQL,
    DIM_STORE_SQL,
    FACT_KEYS,
    FACT_RENTAL_SQL,
    StarTables,
    build_star,
)
from reelhouse.sources.tables import parquet_sources

#: Largest description table, in rows of a few short texts, that is broadcast.
MAX_DESCRIPTIONS = 200_000


def build_rental_fact_flat(star: StarTables, renter: DataFrame) -> DataFrame:
    """Every row of the fact with its day, customer, store, film and clerk described.

    Descriptions are left-joined on one row per key, so the fact keeps its rows
    and counts. The day follows from its key. Customers have their current
    name; other texts are as in the dimensions.
    """
    described = (
        (latest_customer_values(renter).select("sk_customer", F.col("name").alias("customer_name")), "sk_customer"),
        (star.dim_store.select("sk_store", "address", "city", "state", "country"), "sk_store"),
        (star.dim_film.select("sk_film", "title", "rating_code", "language", "release_year"), "sk_film"),
        (star.dim_staff.select("sk_staff", F.col("name").alias("staff_name")), "sk_staff"),
    )
    flat = star.fact_rental.withColumn("date", F.to_date(F.col("sk_date").cast("string"), "yyyyMMdd"))
    for table, key in described:
        flat = flat.join(broadcast_if_small(table.dropDuplicates([key]), MAX_DESCRIPTIONS), key, "left")
    parts = date_parts("date")
    return flat.select(
        *FACT_KEYS, "count_rentals", "date", *(parts[p].alias(p) for p in ("quarter", "year", "month")), "customer_name",
        "address", "city", "state", "country", "title", "rating_code", "language", "release_year", "staff_name",
    )


def rental_fact_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the wide rental table for dashboards and file exports, and read it back."""
    src = parquet_sources(spark, source_dir)
    warehouse = default_warehouse(spark)
    warehouse.ensure_schema()
    warehouse.publish("rental_fact_flat", build_rental_fact_flat(build_star(src), src["renter"]))
    return warehouse.read("rental_fact_flat")


RENTAL_FACT_FLAT_SQL = f"""
SELECT f.sk_customer, f.sk_date, f.sk_store, f.sk_film, f.sk_staff, f.count_rentals, d.date, d.quarter, d.year, d.month,
       c.name AS customer_name, s.address, s.city, s.state, s.country, m.title, m.rating_code, m.language,
       m.release_year, e.name AS staff_name
FROM ({FACT_RENTAL_SQL}) f
LEFT JOIN ({DIM_DATE_SQL}) d ON f.sk_date = d.sk_date
LEFT JOIN ({DIM_CUSTOMER_MERGE_SQL}) c ON f.sk_customer = c.sk_customer
LEFT JOIN (SELECT DISTINCT sk_store, address, city, state, country FROM ({DIM_STORE_SQL}) t) s ON f.sk_store = s.sk_store
LEFT JOIN ({DIM_FILM_SQL}) m ON f.sk_film = m.sk_film
LEFT JOIN ({DIM_STAFF_SQL}) e ON f.sk_staff = e.sk_staff
"""
