"""The building-block operators, each run on its own over the source tables.

The star builders compose these operators; here each one runs alone over
whole source tables, as a data team uses them for ad-hoc preparation, and
each has its SQL statement beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions import calendar_date, date_key, date_parts, full_name
from reelhouse.operators.aggregates import distinct_rows, group_count
from reelhouse.operators.joins import join_mapped_key, join_natural_key, join_shared_key, star_join
from reelhouse.plans.star import DIM_STAFF_SQL, DIM_STORE_SQL, build_dim_staff, build_dim_store, build_location
from reelhouse.sources.declared import declared_columns
from reelhouse.sources.tables import parquet_sources


def _cols(table: str) -> list[str]:
    return declared_columns(table)


def _list(alias: str, cols: list[str], rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    return ", ".join(f"{alias}.{c} AS {rename.get(c, c)}" for c in cols)


# --- scans and projections --------------------------------------------------------------


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental table read whole with its declared columns."""
    return parquet_sources(spark, source_dir)["rental"]


SCAN_TABLE_SQL = f"SELECT {', '.join(_cols('rental'))} FROM rental"


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows reduced to id, names and email, in that order."""
    return parquet_sources(spark, source_dir)["renter"].select("customer_id", "first_name", "last_name", "email")


SELECT_COLUMNS_SQL = "SELECT customer_id, first_name, last_name, email FROM renter"

FILM_RENAMES = {"film_id": "sk_film", "rating": "rating_code", "length": "film_duration", "absent_column": "ignored"}


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film rows with dimension names for three columns; names not present are ignored."""
    return parquet_sources(spark, source_dir)["film"].withColumnsRenamed(FILM_RENAMES)


RENAME_COLUMNS_SQL = f"SELECT {_list('f', _cols('film'), FILM_RENAMES)} FROM film f"


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff rows with their full name and the calendar day of their last update added."""
    staff = parquet_sources(spark, source_dir)["staff"]
    return staff.withColumns(
        {"name": full_name("first_name", "last_name"), "updated_on": calendar_date("last_update")}
    )


DERIVE_COLUMNS_SQL = (
    "SELECT *, first_name || ' ' || last_name AS name, CAST(last_update AS DATE) AS updated_on FROM staff"
)


# --- joins ---------------------------------------------------------------------------------


def join_shared_key_address_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses joined to their city on the shared ``city_id``; both ``last_update`` columns kept, suffixed."""
    src = parquet_sources(spark, source_dir)
    return join_shared_key(src["address"], src["city"], "city_id")


def _shared_key_sql() -> str:
    left = _cols("address")
    right = [c for c in _cols("city") if c != "city_id"]
    clash = set(left) & set(right)
    left_list = ", ".join(f"a.{c} AS {c}_x" if c in clash else f"a.{c}" for c in left)
    right_list = ", ".join(f"c.{c} AS {c}_y" if c in clash else f"c.{c}" for c in right)
    return f"SELECT {left_list}, {right_list} FROM address a JOIN city c ON a.city_id IS NOT DISTINCT FROM c.city_id"


JOIN_SHARED_KEY_SQL = _shared_key_sql()


def join_mapped_key_store_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store rows joined to their manager's staff row (``manager_staff_id`` = ``staff_id``), both keys kept."""
    src = parquet_sources(spark, source_dir)
    return join_mapped_key(src["store"], src["staff"], "manager_staff_id", "staff_id")


def _mapped_key_sql() -> str:
    left, right = _cols("store"), _cols("staff")
    clash = (set(left) & set(right)) - {"manager_staff_id", "staff_id"}
    left_list = ", ".join(f"s.{c} AS {c}_x" if c in clash else f"s.{c}" for c in left)
    right_list = ", ".join(f"m.{c} AS {c}_y" if c in clash else f"m.{c}" for c in right)
    return (
        f"SELECT {left_list}, {right_list} FROM store s "
        "JOIN staff m ON s.manager_staff_id IS NOT DISTINCT FROM m.staff_id"
    )


JOIN_MAPPED_KEY_SQL = _mapped_key_sql()


def flatten_hierarchy_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses flattened through city and country (district as state); any missing link drops the address."""
    src = parquet_sources(spark, source_dir)
    return build_location(src["address"], src["city"], src["country"])


FLATTEN_HIERARCHY_SQL = """
SELECT a.address_id, a.address, a.district AS state, a.city_id, c.city, c.country_id, n.country
FROM address a
JOIN city c ON a.city_id IS NOT DISTINCT FROM c.city_id
JOIN country n ON c.country_id IS NOT DISTINCT FROM n.country_id
"""


def join_natural_key_staff_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension rows with every store whose manager has the same full name (NULL names match)."""
    src = parquet_sources(spark, source_dir)
    staff = src["staff"]
    dim_staff = build_dim_staff(staff)
    dim_store = build_dim_store(src["store"], staff, src["address"], src["city"], src["country"])
    return join_natural_key(dim_staff, dim_store, "name", "sk_store")


JOIN_NATURAL_KEY_SQL = f"""
WITH dim_staff AS ({DIM_STAFF_SQL}), dim_store AS ({DIM_STORE_SQL})
SELECT e.sk_staff, e.name, e.email, s.sk_store
FROM dim_staff e JOIN dim_store s ON e.name IS NOT DISTINCT FROM s.name
"""


def star_join_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental rows with their copy's film and store, then the film's title and rate."""
    src = parquet_sources(spark, source_dir)
    return star_join(
        src["rental"],
        [
            (src["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id", "inventory_id"),
            (src["film"].select("film_id", "title", "rental_rate"), "film_id", "film_id"),
        ],
    )


STAR_JOIN_SQL = f"""
SELECT {_list('r', _cols('rental'))}, i.film_id, i.store_id, f.title, f.rental_rate
FROM rental r
JOIN inventory i ON r.inventory_id IS NOT DISTINCT FROM i.inventory_id
JOIN film f ON i.film_id IS NOT DISTINCT FROM f.film_id
"""


# --- aggregation ----------------------------------------------------------------------------


def distinct_rows_renter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with exact repeats removed, NULLs counting as equal."""
    return distinct_rows(parquet_sources(spark, source_dir)["renter"])


DISTINCT_ROWS_SQL = f"SELECT DISTINCT {', '.join(_cols('renter'))} FROM renter"


def group_count_customer_clerk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL rental ids per customer and clerk; rows with a NULL key are left out."""
    rental = parquet_sources(spark, source_dir)["rental"]
    return group_count(rental, ["customer_id", "staff_id"], "rental_id", "rentals")


GROUP_COUNT_SQL = """
SELECT customer_id, staff_id, count(rental_id) AS rentals FROM rental
WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL GROUP BY 1, 2
"""


# --- scalar functions ------------------------------------------------------------------------


def full_name_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer row's id and full name (NULL when a part is NULL)."""
    renter = parquet_sources(spark, source_dir)["renter"]
    return renter.select("customer_id", full_name("first_name", "last_name").alias("name"))


FULL_NAME_SQL = "SELECT customer_id, first_name || ' ' || last_name AS name FROM renter"


def date_key_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental row's id and its checkout day as a yyyymmdd integer key."""
    rental = parquet_sources(spark, source_dir)["rental"]
    return rental.select("rental_id", date_key("rental_date").alias("sk_date"))


DATE_KEY_SQL = """
SELECT rental_id, CAST(year(rental_date) * 10000 + month(rental_date) * 100 + day(rental_date) AS INT) AS sk_date
FROM rental
"""


def calendar_date_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental row's id, checkout day and return day, the time of day dropped."""
    rental = parquet_sources(spark, source_dir)["rental"]
    return rental.select(
        "rental_id", calendar_date("rental_date").alias("rental_day"), calendar_date("return_date").alias("return_day")
    )


CALENDAR_DATE_SQL = (
    "SELECT rental_id, CAST(rental_date AS DATE) AS rental_day, CAST(return_date AS DATE) AS return_day FROM rental"
)


def date_parts_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental row's id with the quarter, year, month and day of its checkout."""
    rental = parquet_sources(spark, source_dir)["rental"]
    parts = date_parts("rental_date")
    return rental.select("rental_id", *[parts[p].alias(p) for p in ("quarter", "year", "month", "day")])


DATE_PARTS_SQL = """
SELECT rental_id, CAST(quarter(rental_date) AS INT) AS quarter, CAST(year(rental_date) AS INT) AS year,
       CAST(month(rental_date) AS INT) AS month, CAST(day(rental_date) AS INT) AS day
FROM rental
"""
