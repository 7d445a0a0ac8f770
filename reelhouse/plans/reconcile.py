"""Reconciling the rental fact with the rentals it is built from.

The fact drops rentals with no customer, no known copy, no film in the film
dimension, no known clerk, or a clerk whose name matches no store manager,
and it counts a rental once per store whose manager shares the clerk's name.
These reports make both effects visible, and check the fact's keys against the
dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.joins import broadcast_if_small
from reelhouse.plans.star import (
    DIM_CUSTOMER_SQL,
    DIM_DATE_SQL,
    DIM_FILM_SQL,
    DIM_STAFF_SQL,
    DIM_STORE_SQL,
    FACT_RENTAL_SQL,
    StarTables,
    build_dimensions,
    build_star,
)
from reelhouse.sources.tables import Sources, parquet_sources

# Reasons a rental row contributes nothing to the fact, in test order.
LOSS_REASONS = ("null_customer", "unknown_copy", "unknown_film", "unknown_clerk", "no_store_for_clerk")


def clerk_has_store(dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``sk_staff -> has_store``: whether any of the clerk's names matches a store manager's."""
    names = dim_store.select("name").distinct().withColumn("matched", F.lit(True))
    flagged = dim_staff.select("sk_staff", "name").join(
        names, dim_staff["name"].eqNullSafe(names["name"]), "left"
    )
    return flagged.groupBy("sk_staff").agg(F.max(F.coalesce("matched", F.lit(False))).alias("has_store"))


def build_fact_loss_report(src: Sources, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each rental row tested against the fact's lookups, in order; rows failing
    a test are counted under the first failure. The lookups (copy -> film
    known, clerk -> has a store) are broadcast when counts prove them small, so
    the rental table is read once and shuffled only for the final count."""
    dims = dims or build_dimensions(src)
    films = dims["dim_film"].select(F.col("sk_film").alias("film_id")).distinct().withColumn("film_known", F.lit(True))
    copies = (
        src["inventory"]
        .select("inventory_id", "film_id")
        .join(films, "film_id", "left")
        .select(
            F.col("inventory_id").alias("copy_id"),
            F.lit(True).alias("copy_known"),
            F.coalesce("film_known", F.lit(False)).alias("film_known"),
        )
    )
    copies = broadcast_if_small(copies)
    clerks = broadcast_if_small(
        clerk_has_store(dims["dim_staff"], dims["dim_store"]).withColumnRenamed("sk_staff", "clerk_id")
    )
    rental = src["rental"].select("customer_id", "inventory_id", "staff_id")
    tested = rental.join(copies, rental["inventory_id"].eqNullSafe(copies["copy_id"]), "left").join(
        clerks, rental["staff_id"] == clerks["clerk_id"], "left"
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("copy_known").isNull(), "unknown_copy")
        .when(~F.col("film_known"), "unknown_film")
        .when(F.col("has_store").isNull(), "unknown_clerk")
        .when(~F.col("has_store"), "no_store_for_clerk")
    )
    return (
        tested.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lost_rows"))
    )


def fact_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental rows that add nothing to the fact, counted by their first failed test."""
    return build_fact_loss_report(parquet_sources(spark, source_dir))


def build_name_fanout_report(src: Sources, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Staff dimension rows whose name matches two or more store rows, with their rental rows.

    Store names are counted per name first, so only one small join meets the
    staff, and rental rows are counted per clerk with a partial aggregation.
    """
    dims = dims or build_dimensions(src)
    stores_per_name = dims["dim_store"].groupBy("name").agg(F.count(F.lit(1)).alias("matched_stores"))
    staff = dims["dim_staff"].select("sk_staff", "name")
    fanned = staff.join(stores_per_name, staff["name"].eqNullSafe(stores_per_name["name"]), "inner").where(
        F.col("matched_stores") >= 2
    ).select("sk_staff", staff["name"], "matched_stores")
    rows_per_clerk = (
        src["rental"].groupBy(F.col("staff_id").alias("sk_staff")).agg(F.count(F.lit(1)).alias("rental_rows"))
    )
    return fanned.join(rows_per_clerk, "sk_staff", "left").select(
        "sk_staff", "name", "matched_stores", F.coalesce("rental_rows", F.lit(0)).cast("bigint").alias("rental_rows")
    )


def name_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clerks whose full name matches two or more store rows, with their rental rows."""
    return build_name_fanout_report(parquet_sources(spark, source_dir))


FACT_LOSS_REPORT_SQL = f"""
WITH dim_film AS ({DIM_FILM_SQL}),
     dim_staff AS ({DIM_STAFF_SQL}),
     dim_store AS ({DIM_STORE_SQL}),
     tested AS (
  SELECT CASE
    WHEN r.customer_id IS NULL THEN 'null_customer'
    WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id IS NOT DISTINCT FROM r.inventory_id)
      THEN 'unknown_copy'
    WHEN NOT EXISTS (SELECT 1 FROM inventory i JOIN dim_film f ON i.film_id = f.sk_film
                     WHERE i.inventory_id IS NOT DISTINCT FROM r.inventory_id) THEN 'unknown_film'
    WHEN NOT EXISTS (SELECT 1 FROM dim_staff e WHERE e.sk_staff = r.staff_id) THEN 'unknown_clerk'
    WHEN NOT EXISTS (SELECT 1 FROM dim_staff e JOIN dim_store s ON e.name IS NOT DISTINCT FROM s.name
                     WHERE e.sk_staff = r.staff_id) THEN 'no_store_for_clerk'
  END AS reason
  FROM rental r)
SELECT reason, count(*) AS lost_rows FROM tested WHERE reason IS NOT NULL GROUP BY 1
"""

NAME_FANOUT_REPORT_SQL = f"""
WITH dim_staff AS ({DIM_STAFF_SQL}),
     dim_store AS ({DIM_STORE_SQL}),
     per_name AS (SELECT name, count(*) AS matched_stores FROM dim_store GROUP BY name)
SELECT e.sk_staff, e.name, p.matched_stores,
       (SELECT count(*) FROM rental r WHERE r.staff_id = e.sk_staff) AS rental_rows
FROM dim_staff e JOIN per_name p ON e.name IS NOT DISTINCT FROM p.name
WHERE p.matched_stores >= 2
"""


# Each dimension with its key, which has the same name in the fact.
DIMENSION_KEYS = {
    "dim_customer": "sk_customer",
    "dim_date": "sk_date",
    "dim_store": "sk_store",
    "dim_film": "sk_film",
    "dim_staff": "sk_staff",
}


def build_star_key_check(star: StarTables) -> DataFrame:
    """Per dimension: the fact's distinct keys, and those that have no row in it or several, with their rentals.

    The fact is read once: its rows are turned into one (dimension, key,
    rentals) row per key column and summed, together with the dimensions' rows,
    in a single aggregation by key with a partial step.
    """
    def entry(name: str, key, rentals, in_fact: bool, rows: int):
        return F.struct(
            F.lit(name).alias("dimension"), F.lit(key).cast("bigint").alias("key"),
            F.lit(rentals).cast("bigint").alias("rentals"), F.lit(in_fact).alias("in_fact"), F.lit(rows).alias("rows"),
        )

    used = [entry(name, F.col(key), F.col("count_rentals"), True, 0) for name, key in DIMENSION_KEYS.items()]
    entries = star.fact_rental.select(F.inline(F.array(*used)))
    for name, dim in star.dimensions().items():
        entries = entries.unionByName(dim.select(F.inline(F.array(entry(name, F.col(DIMENSION_KEYS[name]), 0, False, 1)))))
    # An entry without a key keeps every dimension in the report, whatever is empty.
    always = [entry(name, None, 0, False, 0) for name in DIMENSION_KEYS]
    entries = entries.unionByName(star.fact_rental.sparkSession.range(1).select(F.inline(F.array(*always))))
    keys = entries.groupBy("dimension", "key").agg(
        F.sum("rentals").alias("rentals"), F.max("in_fact").alias("in_fact"), F.sum("rows").alias("rows")
    )
    missing, repeated = F.col("in_fact") & (F.col("rows") == 0), F.col("in_fact") & (F.col("rows") > 1)
    return keys.groupBy("dimension").agg(
        F.count_if("in_fact").alias("fact_keys"),
        F.count_if(missing).alias("missing_keys"),
        F.sum(F.when(missing, F.col("rentals")).otherwise(0)).alias("missing_rentals"),
        F.count_if(repeated).alias("repeated_keys"),
        F.sum(F.when(repeated, F.col("rentals")).otherwise(0)).alias("repeated_rentals"),
    )


def star_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that would lose or multiply rentals when joined to their dimension."""
    return build_star_key_check(build_star(parquet_sources(spark, source_dir)))


def _star_key_check_sql() -> str:
    dims = dict(zip(DIMENSION_KEYS, (DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_STORE_SQL, DIM_FILM_SQL, DIM_STAFF_SQL)))
    checks = (
        f"""
SELECT '{name}' AS dimension, count(*) AS fact_keys, count(*) FILTER (WHERE d.n IS NULL) AS missing_keys,
       CAST(coalesce(sum(f.rentals) FILTER (WHERE d.n IS NULL), 0) AS BIGINT) AS missing_rentals,
       count(*) FILTER (WHERE d.n > 1) AS repeated_keys,
       CAST(coalesce(sum(f.rentals) FILTER (WHERE d.n > 1), 0) AS BIGINT) AS repeated_rentals
FROM (SELECT {key} AS k, sum(count_rentals) AS rentals FROM fact GROUP BY 1) f
LEFT JOIN (SELECT {key} AS k, count(*) AS n FROM ({dims[name]}) t GROUP BY 1) d ON f.k = d.k
"""
        for name, key in DIMENSION_KEYS.items()
    )
    return f"WITH fact AS ({FACT_RENTAL_SQL})" + "UNION ALL".join(checks)


STAR_KEY_CHECK_SQL = _star_key_check_sql()
