"""The star schema: five dimensions and the rental fact.

Builders take source DataFrames and return lazy DataFrames; they do no I/O.
Matching rules, kept on purpose because reports downstream depend on them:

* every join is inner, so rows with a missing link vanish;
* NULL join keys match each other;
* a rental's store is found through its clerk's full name, which is joined to
  the store managers' names. A clerk who manages nothing drops out, and a name
  shared by k managers counts the rental once per matching store, so
  ``sum(count_rentals)`` need not equal the number of rentals;
* deduplication is over whole rows, so a key can repeat when its versions
  differ; ``dim_store`` is not deduplicated at all.

The ``*_SQL`` constants state each output in SQL over the source tables (valid
in DuckDB); the tests compare the builders with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date, date_key, date_parts, full_name, not_null_or_fail
from reelhouse.operators.aggregates import distinct_rows, group_count
from reelhouse.operators.joins import broadcast_if_small, flatten_hierarchy, join_mapped_key, join_shared_key
from reelhouse.sources.tables import Sources, parquet_sources

FACT_KEYS = ("sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff")
NULL_RENTAL_DATE = "rental.rental_date is NULL: the date dimension cannot be built"


def _person_dimension(people: DataFrame, id_column: str, key: str) -> DataFrame:
    return distinct_rows(
        people.select(
            F.col(id_column).alias(key),
            full_name("first_name", "last_name").alias("name"),
            F.col("email"),
        )
    )


def build_dim_customer(renter: DataFrame) -> DataFrame:
    """One row per distinct (customer id, full name, email) over every customer row."""
    return _person_dimension(renter, "customer_id", "sk_customer")


def build_dim_staff(staff: DataFrame) -> DataFrame:
    """One row per distinct (staff id, full name, email)."""
    return _person_dimension(staff, "staff_id", "sk_staff")


def build_location(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Addresses flattened with their city and country; ``district`` becomes ``state``."""
    return flatten_hierarchy(
        address.select("address_id", "address", F.col("district").alias("state"), "city_id"),
        [
            (city.select("city_id", "city", "country_id"), "city_id"),
            (country.select("country_id", "country"), "country_id"),
        ],
    )


def build_dim_store(
    store: DataFrame, staff: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Each store row with its manager's full name and flattened location (not deduplicated)."""
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"), full_name("first_name", "last_name").alias("name")
    )
    stores = store.select(F.col("store_id").alias("sk_store"), "manager_staff_id", "address_id")
    with_manager = join_shared_key(stores, managers, "manager_staff_id")
    located = join_shared_key(with_manager, build_location(address, city, country), "address_id")
    return located.select("sk_store", "name", "address", "city", "state", "country")


def build_dim_film(film: DataFrame, film_language: DataFrame) -> DataFrame:
    """Films with their language name (blank padding kept); films without a language drop out."""
    films = film.select(
        F.col("film_id").alias("sk_film"),
        F.col("rating").alias("rating_code"),
        F.col("length").alias("film_duration"),
        "rental_duration",
        "language_id",
        "release_year",
        "title",
    )
    languages = film_language.select("language_id", F.col("name").alias("language"))
    joined = join_shared_key(films, languages, "language_id")
    return distinct_rows(
        joined.select(
            "sk_film", "rating_code", "film_duration", "rental_duration", "language", "release_year", "title"
        )
    )


def checked_rental_date(rental: DataFrame) -> DataFrame:
    """``rental`` whose ``rental_date`` raises at run time when NULL."""
    return rental.withColumn("rental_date", not_null_or_fail("rental_date", NULL_RENTAL_DATE))


def build_dim_date(rental: DataFrame) -> DataFrame:
    """One row per calendar day with at least one rental row, with its key and parts.

    Days are made distinct first, so the parts are computed once per day and
    the aggregation shuffles at most one row per day and partition.
    """
    days = distinct_rows(
        checked_rental_date(rental).select(calendar_date("rental_date").alias("date"))
    )
    parts = date_parts("date")
    return days.select(
        date_key("date").alias("sk_date"),
        "date",
        parts["quarter"].alias("quarter"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
    )


def copy_films(inventory: DataFrame, dim_film: DataFrame) -> DataFrame:
    """``inventory_id -> sk_film`` for copies whose film is in the film dimension.

    The film dimension can hold several rows per film (whole-row distinct), and
    each one matches, as in the fact's row-by-row join.
    """
    copies = inventory.select("inventory_id", "film_id")
    return join_mapped_key(copies, dim_film.select("sk_film"), "film_id", "sk_film", null_safe=False).select(
        "inventory_id", "sk_film"
    )


def clerk_stores(dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """``sk_staff -> sk_store`` through equal full names, NULL names matching.

    Both sides are dimensions, so this small join runs before the rentals are
    touched and the big table meets one precomputed mapping.
    """
    return join_shared_key(
        dim_staff.select("sk_staff", "name"), dim_store.select("name", "sk_store"), "name"
    ).select("sk_staff", "sk_store")


def build_fact_rental(
    rental: DataFrame,
    inventory: DataFrame,
    dim_date: DataFrame,
    dim_film: DataFrame,
    dim_staff: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Rentals counted per customer, day, store, film and clerk.

    The date key is computed from ``rental_date`` rather than joined: the date
    dimension holds exactly the days of the same rental rows, so that join can
    never drop a row. ``dim_date`` is accepted for the signature's sake and to
    keep the fact tied to the written dimension set.

    Rentals meet two precomputed lookups (copy -> film, clerk -> store), each
    broadcast when a count proves it small, then one aggregation on the five
    keys with a map-side partial step. At full scale the copy lookup is too
    big to broadcast and the rentals are shuffled once by copy id.
    """
    del dim_date
    rentals = checked_rental_date(rental).select(
        F.col("customer_id").alias("sk_customer"),
        date_key("rental_date").alias("sk_date"),
        "inventory_id",
        F.col("staff_id").alias("sk_staff"),
        "rental_id",
    )
    with_film = join_shared_key(rentals, broadcast_if_small(copy_films(inventory, dim_film)), "inventory_id")
    clerks = broadcast_if_small(clerk_stores(dim_staff, dim_store))
    with_store = join_shared_key(with_film, clerks, "sk_staff", null_safe=False)
    return group_count(with_store, FACT_KEYS, "rental_id", "count_rentals")


@dataclass
class StarTables:
    """The six built (unwritten) star tables."""

    dim_customer: DataFrame
    dim_staff: DataFrame
    dim_store: DataFrame
    dim_film: DataFrame
    dim_date: DataFrame
    fact_rental: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_staff": self.dim_staff,
            "dim_store": self.dim_store,
            "dim_film": self.dim_film,
            "dim_date": self.dim_date,
        }

    def as_dict(self) -> dict[str, DataFrame]:
        return {**self.dimensions(), "fact_rental": self.fact_rental}


def build_dimensions(src: Sources) -> dict[str, DataFrame]:
    """The five dimensions from the source tables."""
    staff = src["staff"]
    return {
        "dim_customer": build_dim_customer(src["renter"]),
        "dim_staff": build_dim_staff(staff),
        "dim_store": build_dim_store(src["store"], staff, src["address"], src["city"], src["country"]),
        "dim_film": build_dim_film(src["film"], src["film_language"]),
        "dim_date": build_dim_date(src["rental"]),
    }


def build_star(src: Sources, dimensions: dict[str, DataFrame] | None = None) -> StarTables:
    """All six tables. Pass ``dimensions`` (e.g. read back after writing) to
    build the fact from exactly those rows."""
    dims = dimensions or build_dimensions(src)
    fact = build_fact_rental(
        src["rental"], src["inventory"], dims["dim_date"], dims["dim_film"], dims["dim_staff"], dims["dim_store"]
    )
    return StarTables(fact_rental=fact, **dims)


# --- queries over a folder of source tables ---------------------------------


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension over every customer row, versions included."""
    return build_dim_customer(parquet_sources(spark, source_dir)["renter"])


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staff dimension."""
    return build_dim_staff(parquet_sources(spark, source_dir)["staff"])


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with manager name and flattened location."""
    src = parquet_sources(spark, source_dir)
    return build_dim_store(src["store"], src["staff"], src["address"], src["city"], src["country"])


def dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film dimension."""
    src = parquet_sources(spark, source_dir)
    return build_dim_film(src["film"], src["film_language"])


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: the days with at least one rental row."""
    return build_dim_date(parquet_sources(spark, source_dir)["rental"])


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental fact built from freshly built dimensions."""
    return build_star(parquet_sources(spark, source_dir)).fact_rental


def group_count_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact in ascending order of its five keys, for ordered exports."""
    return fact_rental(spark, source_dir).orderBy(*FACT_KEYS)


# --- the same outputs in SQL, for comparison ---------------------------------

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
FROM renter
"""

DIM_STAFF_SQL = """
SELECT DISTINCT staff_id AS sk_staff, first_name || ' ' || last_name AS name, email
FROM staff
"""

DIM_STORE_SQL = """
SELECT s.store_id AS sk_store, m.first_name || ' ' || m.last_name AS name,
       a.address, c.city, a.district AS state, n.country
FROM store s
JOIN staff m ON s.manager_staff_id IS NOT DISTINCT FROM m.staff_id
JOIN address a ON s.address_id IS NOT DISTINCT FROM a.address_id
JOIN city c ON a.city_id IS NOT DISTINCT FROM c.city_id
JOIN country n ON c.country_id IS NOT DISTINCT FROM n.country_id
"""

DIM_FILM_SQL = """
SELECT DISTINCT f.film_id AS sk_film, f.rating AS rating_code, f.length AS film_duration,
       f.rental_duration, l.name AS language, f.release_year, f.title
FROM film f JOIN film_language l ON f.language_id IS NOT DISTINCT FROM l.language_id
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS sk_date, d AS date,
       CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental) x
"""

FACT_RENTAL_SQL = f"""
WITH dim_film AS ({DIM_FILM_SQL}),
     dim_staff AS ({DIM_STAFF_SQL}),
     dim_store AS ({DIM_STORE_SQL}),
     dim_date AS ({DIM_DATE_SQL})
SELECT r.customer_id AS sk_customer, d.sk_date, s.sk_store, f.sk_film, e.sk_staff,
       count(r.rental_id) AS count_rentals
FROM rental r
JOIN dim_date d ON CAST(r.rental_date AS DATE) = d.date
JOIN inventory i ON r.inventory_id IS NOT DISTINCT FROM i.inventory_id
JOIN dim_film f ON i.film_id = f.sk_film
JOIN dim_staff e ON r.staff_id = e.sk_staff
JOIN dim_store s ON e.name IS NOT DISTINCT FROM s.name
WHERE r.customer_id IS NOT NULL
GROUP BY r.customer_id, d.sk_date, s.sk_store, f.sk_film, e.sk_staff
"""

GROUP_COUNT_ORDERED_SQL = FACT_RENTAL_SQL + "ORDER BY 1, 2, 3, 4, 5\n"
