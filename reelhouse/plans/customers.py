"""Customer jobs over the customer change feed: history, records as of a rental, upserts, duplicates, households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import email_key, full_name
from reelhouse.operators.aggregates import latest_version
from reelhouse.operators.graph import connected_components, star_edges
from reelhouse.operators.sequence import with_next
from reelhouse.plans.current import RENTAL_CURRENT_SQL, RENTER_CURRENT_SQL, build_rental_current, build_renter_current
from reelhouse.sinks.stored import StoredTable
from reelhouse.sources.tables import parquet_sources

HISTORY_COLUMNS = ("sk_customer", "name", "email", "address_id", "valid_from", "valid_to", "is_current")


# --- dim_customer_history (type 2 history) -------------------------------------------


def customer_versions(renter: DataFrame) -> DataFrame:
    """One row per distinct (customer, last_update) version, exact repeats collapsed."""
    versions = renter.select(
        F.col("customer_id").alias("sk_customer"),
        full_name("first_name", "last_name").alias("name"),
        "email",
        "address_id",
        F.col("last_update").alias("valid_from"),
    )
    return versions.dropDuplicates(["sk_customer", "valid_from"])


def close_versions(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version is valid until the customer's next one."""
    linked = with_next(versions, "sk_customer", "valid_from", "valid_to")
    return linked.select(
        "sk_customer", "name", "email", "address_id", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def relink_customers(history: DataFrame | None, changes: DataFrame) -> DataFrame:
    """History rows of the customers named in ``changes``, after adding their new versions.

    Only those customers are recomputed: their stored versions and the new
    ones are re-linked, which closes the previously current version.
    """
    new_versions = customer_versions(changes)
    if history is None:
        return close_versions(new_versions)
    touched = new_versions.select("sk_customer").distinct()
    stored = history.join(touched, "sk_customer", "left_semi").select(*new_versions.columns)
    return close_versions(stored.unionByName(new_versions).dropDuplicates(["sk_customer", "valid_from"]))


def merge_customer_history(history: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The whole history after a batch of changed customer rows."""
    relinked = relink_customers(history, changes)
    if history is None:
        return relinked
    touched = relinked.select("sk_customer").distinct()
    return history.select(*HISTORY_COLUMNS).join(touched, "sk_customer", "left_anti").unionByName(relinked)


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored customer history up to date and read it back."""
    table = StoredTable.of_source(spark, "dim_customer_history", source_dir, merge_customer_history)
    return table.catch_up(parquet_sources(spark, source_dir)["renter"])


DIM_CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email, address_id,
                  last_update AS valid_from FROM renter)
SELECT sk_customer, name, email, address_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sk_customer ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY sk_customer ORDER BY valid_from) IS NULL AS is_current
FROM v
"""


# --- rental_customer_as_of --------------------------------------------------------------


def build_rental_customer_as_of(rc: DataFrame, renter: DataFrame) -> DataFrame:
    """Each rental with the customer version that was valid at checkout; NULLs where there was none.

    The validity intervals of a customer don't overlap, so a rental meets one
    at most. It is a left join on the customer id, in which adaptive
    execution can split the rentals of a very busy account.
    """
    versions = close_versions(customer_versions(renter))
    started = versions["valid_from"] <= rc["rental_date"]
    not_replaced = versions["valid_to"].isNull() | (rc["rental_date"] < versions["valid_to"])
    valid = (rc["customer_id"] == versions["sk_customer"]) & started & not_replaced
    return rc.join(versions, valid, "left").select(
        "rental_id", "customer_id", "rental_date", "valid_from", "name", "email", "address_id"
    )


def rental_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals with the name, email and address that their customer had at checkout."""
    src = parquet_sources(spark, source_dir)
    return build_rental_customer_as_of(build_rental_current(src["rental"], ["rental_date", "customer_id"]), src["renter"])


RENTAL_CUSTOMER_AS_OF_SQL = f"""
WITH rc AS ({RENTAL_CURRENT_SQL}),
  v AS (SELECT DISTINCT customer_id, first_name || ' ' || last_name AS name, email, address_id,
               last_update AS valid_from FROM renter)
SELECT rc.rental_id, rc.customer_id, rc.rental_date, v.valid_from, v.name, v.email, v.address_id
FROM rc ASOF LEFT JOIN v ON rc.customer_id = v.customer_id AND rc.rental_date >= v.valid_from
"""


# --- dim_customer_merge (upsert by key) -----------------------------------------------


def latest_customer_values(changes: DataFrame) -> DataFrame:
    """(sk_customer, name, email) of each changed customer's latest row."""
    latest = latest_version(changes, "customer_id", ["last_update"])
    return latest.select(
        F.col("customer_id").alias("sk_customer"), full_name("first_name", "last_name").alias("name"), "email"
    )


def upsert_customers(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Existing keys updated, new keys inserted, none deleted."""
    updates = latest_customer_values(changes)
    if current is None:
        return updates
    return current.join(updates.select("sk_customer"), "sk_customer", "left_anti").unionByName(updates)


def dim_customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert changed customers into the stored one-row-per-customer dimension and read it back."""
    table = StoredTable.of_source(spark, "dim_customer_merge", source_dir, upsert_customers)
    return table.catch_up(parquet_sources(spark, source_dir)["renter"])


DIM_CUSTOMER_MERGE_SQL = f"""
SELECT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
FROM ({RENTER_CURRENT_SQL}) c
"""


# --- customer_email_duplicates ---------------------------------------------------------


def build_customer_email_duplicates(renter: DataFrame) -> DataFrame:
    """Email keys held by two or more current customers, with the count and the sorted ids."""
    current = build_renter_current(renter).select("customer_id", email_key("email").alias("email_key"))
    groups = current.where(F.col("email_key").isNotNull()).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )
    return groups.where(F.col("customers") >= 2)


def customer_email_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email addresses shared by several current customers, ignoring case, blanks and Unicode form."""
    return build_customer_email_duplicates(parquet_sources(spark, source_dir)["renter"])


CUSTOMER_EMAIL_DUPLICATES_SQL = f"""
WITH k AS (SELECT customer_id, lower(nfc_normalize(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS email_key
           FROM ({RENTER_CURRENT_SQL}) c)
SELECT email_key, count(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


# --- household_components ----------------------------------------------------------------


def build_household_components(renter: DataFrame) -> DataFrame:
    """Customers linked by a shared address or email key, through any chain of links.

    Each shared value links its customers to the value's smallest customer
    (a star, not all pairs); components come from iterative label propagation.
    """
    current = build_renter_current(renter).select(
        "customer_id", "address_id", email_key("email").alias("email_key")
    )
    edges = star_edges(current, "customer_id", "address_id").unionByName(
        star_edges(current, "customer_id", "email_key")
    )
    comps = connected_components(edges)
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("household_size"))
    return comps.join(sized, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("household_id"), "household_size"
    )


def household_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households of current customers linked by shared address or email."""
    return build_household_components(parquet_sources(spark, source_dir)["renter"])


# Households in SQL: reachability over shared-address and shared-email links.
HOUSEHOLD_COMPONENTS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT customer_id, address_id,
         nullif(lower(nfc_normalize(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))), '') AS k
  FROM ({RENTER_CURRENT_SQL}) cur),
  links AS (
  SELECT a.customer_id AS s, b.customer_id AS d FROM c a JOIN c b
    ON a.customer_id <> b.customer_id AND (a.address_id = b.address_id OR a.k = b.k)),
  reach(node, root) AS (
  SELECT s, s FROM links
  UNION
  SELECT l.d, r.root FROM reach r JOIN links l ON r.node = l.s),
  households AS (SELECT node, min(root) AS household_id FROM reach GROUP BY node)
SELECT node AS customer_id, household_id, count(*) OVER (PARTITION BY household_id) AS household_size
FROM households
"""
