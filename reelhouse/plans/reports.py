"""Reporting queries over current rentals.

Every report counts rentals, not deliveries: it starts from the current-state
rental view (one row per rental id). Where a report needs film or store
attributes, rentals are first aggregated to the grain of the lookup key and
only then joined, so the large side is reduced before any join.

Each ``*_SQL`` constant states the same result in SQL over the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date, days_between, hours_between, money_sum, month_start
from reelhouse.operators.joins import broadcast_if_small
from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.sources.tables import Sources, parquet_sources

AS_OF_DATE = "2026-01-01"
AS_OF_TIME = "2026-01-01 00:00:00"

_RC = f"WITH rc AS ({RENTAL_CURRENT_SQL})\n"


def _returned_ok() -> F.Column:
    return F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date"))


def rentals_with_copy(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Current rentals whose copy exists, with the copy's ``film_id`` and ``store_id``.

    ``inventory`` is a plain scan, so Spark's size estimate is its file size:
    the planner broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``
    and shuffles both sides by copy id above it.
    """
    return rc.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "inner")


# --- daily_active_customers -------------------------------------------------


def build_daily_active_customers(rc: DataFrame) -> DataFrame:
    """Per checkout day: distinct non-NULL customers and all rentals."""
    return rc.groupBy(calendar_date("rental_date").alias("rental_day")).agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rentals")
    )


def daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: distinct renting customers and number of rentals."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_daily_active_customers(rc)


DAILY_ACTIVE_CUSTOMERS_SQL = _RC + """
SELECT CAST(rental_date AS DATE) AS rental_day, count(DISTINCT customer_id) AS customers, count(*) AS rentals
FROM rc GROUP BY 1
"""


# --- rentals_by_weekday_hour -------------------------------------------------


def build_rentals_by_weekday_hour(rc: DataFrame) -> DataFrame:
    """Rentals per ISO weekday (1 = Monday) and hour of the stored local time."""
    return rc.groupBy(
        (F.weekday("rental_date") + 1).cast("int").alias("weekday"),
        F.hour("rental_date").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("rentals"))


def rentals_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental volume by ISO weekday (1 = Monday) and hour of the stored local time."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date"])
    return build_rentals_by_weekday_hour(rc)


RENTALS_BY_WEEKDAY_HOUR_SQL = _RC + """
SELECT CAST(isodow(rental_date) AS INT) AS weekday, CAST(hour(rental_date) AS INT) AS hour, count(*) AS rentals
FROM rc GROUP BY 1, 2
"""


# --- top_customers -------------------------------------------------------------


def build_top_customers(rc: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with most rentals; ties go to the smaller id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most k rows per partition, so only k rows ever meet in one task.
    """
    counts = rc.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"))
    order = [F.col("rentals").desc(), F.col("customer_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "rentals"
    )


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the most rentals, ranked."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["customer_id"])
    return build_top_customers(rc)


TOP_CUSTOMERS_SQL = _RC + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rentals DESC, customer_id) AS INT) AS rank, customer_id, rentals
  FROM (SELECT customer_id, count(*) AS rentals FROM rc WHERE customer_id IS NOT NULL GROUP BY 1) c
) ranked WHERE rank <= 100
"""


# --- top_films_per_month -------------------------------------------------------


def build_top_films_per_month(rc: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each month, ties to the smaller film id.

    Rentals are counted per (month, film) before the title is joined, and the
    per-month ranking keeps ``k`` rows per month before its final shuffle.
    """
    monthly = (
        rentals_with_copy(rc, inventory)
        .groupBy(month_start("rental_date").alias("month_start"), "film_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    titled = monthly.join(film.select("film_id", "title"), "film_id", "inner")
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    )
    ranked = titled.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select("month_start", "rank", "film_id", "title", "rentals")


def top_films_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most rented films of each calendar month."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_top_films_per_month(rc, src["inventory"], src["film"])


TOP_FILMS_PER_MONTH_SQL = _RC + """
, monthly AS (
  SELECT CAST(date_trunc('month', rc.rental_date) AS DATE) AS month_start, i.film_id, f.title, count(*) AS rentals
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  GROUP BY 1, 2, 3)
SELECT month_start, rank, film_id, title, rentals FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY rentals DESC, film_id) AS INT) AS rank
  FROM monthly) r
WHERE rank <= 10
"""


# --- revenue_by_month_store ----------------------------------------------------


def build_revenue_by_month_store(rc: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Rentals and list-rate revenue per checkout month and copy's store.

    Rentals are counted per (month, store, film) first, so the film lookup
    meets aggregated rows; money is summed exactly.
    """
    per_film = (
        rentals_with_copy(rc, inventory)
        .groupBy(month_start("rental_date").alias("month_start"), "store_id", "film_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    priced = per_film.join(film.select("film_id", "rental_rate"), "film_id", "inner")
    return priced.groupBy("month_start", "store_id").agg(
        F.sum("n").alias("rentals"), money_sum(F.col("n") * F.col("rental_rate")).alias("revenue")
    )


def revenue_by_month_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental revenue per store and month at the films' list rental rates."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_revenue_by_month_store(rc, src["inventory"], src["film"])


REVENUE_BY_MONTH_STORE_SQL = _RC + """
SELECT CAST(date_trunc('month', rc.rental_date) AS DATE) AS month_start, i.store_id,
       count(*) AS rentals, sum(f.rental_rate) AS revenue
FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY 1, 2
"""


# --- staff_monthly_rank --------------------------------------------------------


def build_staff_monthly_rank(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rentals per (month, copy's store, clerk) with the clerk's dense rank in the store's month."""
    counts = (
        rentals_with_copy(rc.where(F.col("staff_id").isNotNull()), inventory)
        .groupBy(month_start("rental_date").alias("month_start"), "store_id", "staff_id")
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    rank = F.dense_rank().over(Window.partitionBy("month_start", "store_id").orderBy(F.col("rentals").desc()))
    return counts.withColumn("rank", rank.cast("int"))


def staff_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per clerk, store and month, with the clerk's dense rank in the store's month."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id", "staff_id"])
    return build_staff_monthly_rank(rc, src["inventory"])


STAFF_MONTHLY_RANK_SQL = _RC + """
SELECT *, CAST(dense_rank() OVER (PARTITION BY month_start, store_id ORDER BY rentals DESC) AS INT) AS rank
FROM (
  SELECT CAST(date_trunc('month', rc.rental_date) AS DATE) AS month_start, i.store_id, rc.staff_id,
         count(*) AS rentals
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id
  WHERE rc.staff_id IS NOT NULL
  GROUP BY 1, 2, 3) c
"""


# --- inventory_utilization -----------------------------------------------------


def build_inventory_utilization(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every copy with its rental count and days out, aggregated per copy before the join."""
    per_copy = rc.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum(F.when(_returned_ok(), days_between("rental_date", "return_date"))).alias("days_out"),
    )
    copies = inventory.select("inventory_id", "film_id", "store_id")
    return copies.join(per_copy, "inventory_id", "left").select(
        "inventory_id",
        "film_id",
        "store_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("days_out", F.lit(0.0)).alias("days_out"),
    )


def inventory_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every copy: rentals and days spent out."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_inventory_utilization(rc, src["inventory"])


INVENTORY_UTILIZATION_SQL = _RC + """
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(u.rentals, 0) AS rentals,
       coalesce(u.days_out, 0.0) AS days_out
FROM inventory i LEFT JOIN (
  SELECT inventory_id, count(*) AS rentals,
         sum(CASE WHEN return_date IS NOT NULL AND return_date >= rental_date
                  THEN datediff('microsecond', rental_date, return_date) / 86400000000.0 END) AS days_out
  FROM rc GROUP BY 1) u ON i.inventory_id = u.inventory_id
"""


# --- rental_duration_by_film ---------------------------------------------------


def build_rental_duration_by_film(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per copy's film: returned rentals and mean and longest days out."""
    returned = rentals_with_copy(rc.where(_returned_ok()), inventory)
    days = days_between("rental_date", "return_date")
    return returned.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("returned"), F.avg(days).alias("avg_days"), F.max(days).alias("max_days")
    )


def rental_duration_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per film: returned rentals and mean and longest days out."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_rental_duration_by_film(rc, src["inventory"])


RENTAL_DURATION_BY_FILM_SQL = _RC + """
SELECT i.film_id, count(*) AS returned,
       avg(datediff('microsecond', rc.rental_date, rc.return_date) / 86400000000.0) AS avg_days,
       max(datediff('microsecond', rc.rental_date, rc.return_date) / 86400000000.0) AS max_days
FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id
WHERE rc.return_date IS NOT NULL AND rc.return_date >= rc.rental_date
GROUP BY 1
"""


# --- customer_rfm --------------------------------------------------------------


def copy_rates(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``inventory_id -> rental_rate`` for copies whose film exists."""
    return inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_rate"), "film_id", "inner"
    ).select("inventory_id", "rental_rate")


def build_customer_rfm(rc: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str = AS_OF_DATE) -> DataFrame:
    """Per renting customer: last rental, whole days to ``as_of``, rentals and list-rate spend."""
    renting = rc.where(F.col("customer_id").isNotNull())
    priced = renting.join(broadcast_if_small(copy_rates(inventory, film)), "inventory_id", "left")
    per_customer = priced.groupBy("customer_id").agg(
        F.max("rental_date").alias("last_rental"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(money_sum("rental_rate"), F.lit(0.0)).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        "last_rental",
        F.datediff(F.lit(as_of).cast("date"), calendar_date("last_rental")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend of every renting customer as of 2026-01-01."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "customer_id", "inventory_id"])
    return build_customer_rfm(rc, src["inventory"], src["film"])


CUSTOMER_RFM_SQL = _RC + """
SELECT rc.customer_id, max(rc.rental_date) AS last_rental,
       CAST(date_diff('day', CAST(max(rc.rental_date) AS DATE), DATE '2026-01-01') AS INT) AS recency_days,
       count(*) AS frequency, coalesce(sum(p.rental_rate), 0.0) AS monetary
FROM rc LEFT JOIN (
  SELECT i.inventory_id, f.rental_rate FROM inventory i JOIN film f ON i.film_id = f.film_id) p
  ON rc.inventory_id = p.inventory_id
WHERE rc.customer_id IS NOT NULL
GROUP BY 1
"""


# --- customer_lifetime_summary -------------------------------------------------


def build_customer_lifetime_summary(renter: DataFrame, rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every customer of ``renter`` with first and last rental, rentals and distinct films (0 when none)."""
    films = rc.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
    stats = films.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.count(F.lit(1)).alias("rentals"),
        F.countDistinct("film_id").alias("distinct_films"),
    )
    customers = renter.select("customer_id").distinct()
    return customers.join(stats, "customer_id", "left").select(
        "customer_id",
        "first_rental",
        "last_rental",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("distinct_films", F.lit(0)).cast("bigint").alias("distinct_films"),
    )


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per customer: first and last rental, rentals and distinct films."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "customer_id", "inventory_id"])
    return build_customer_lifetime_summary(src["renter"], rc, src["inventory"])


CUSTOMER_LIFETIME_SUMMARY_SQL = _RC + """
SELECT c.customer_id, s.first_rental, s.last_rental, coalesce(s.rentals, 0) AS rentals,
       coalesce(s.distinct_films, 0) AS distinct_films
FROM (SELECT DISTINCT customer_id FROM renter) c
LEFT JOIN (
  SELECT rc.customer_id, min(rc.rental_date) AS first_rental, max(rc.rental_date) AS last_rental,
         count(*) AS rentals, count(DISTINCT i.film_id) AS distinct_films
  FROM rc LEFT JOIN inventory i ON rc.inventory_id = i.inventory_id
  GROUP BY 1) s ON c.customer_id = s.customer_id
"""


# --- never_rented_films --------------------------------------------------------


def build_never_rented_films(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films with no rental row of any kind for any of their copies (an anti-join on rented films)."""
    rented_copies = rental.select("inventory_id").distinct()
    rented_films = inventory.join(rented_copies, "inventory_id", "left_semi").select("film_id")
    return film.select("film_id", "title").join(rented_films, "film_id", "left_anti")


def never_rented_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films that no rental row of any kind ever named a copy of."""
    src = parquet_sources(spark, source_dir)
    return build_never_rented_films(src["film"], src["inventory"], src["rental"])


NEVER_RENTED_FILMS_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (
  SELECT 1 FROM inventory i JOIN rental r ON r.inventory_id = i.inventory_id WHERE i.film_id = f.film_id)
"""


# --- overdue_rentals -----------------------------------------------------------


def build_overdue_rentals(rc: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str = AS_OF_TIME) -> DataFrame:
    """Current rentals returned after their due date, or still out past it at ``as_of``."""
    matched = rentals_with_copy(rc, inventory).join(
        film.select("film_id", "rental_duration"), "film_id", "inner"
    )
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    ended = F.coalesce(F.col("return_date"), as_of_ts)
    return (
        matched.withColumn("due_date", due)
        .where(ended > F.col("due_date"))
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            "due_date",
            "return_date",
            days_between(F.col("due_date"), ended).alias("days_late"),
        )
    )


def overdue_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals returned after the allowed period, or still out past it on 2026-01-01."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "customer_id", "inventory_id"])
    return build_overdue_rentals(rc, src["inventory"], src["film"])


OVERDUE_RENTALS_SQL = _RC + """
SELECT rental_id, customer_id, film_id, due_date, return_date,
       datediff('microsecond', due_date, coalesce(return_date, TIMESTAMP '2026-01-01 00:00:00')) / 86400000000.0
         AS days_late
FROM (
  SELECT rc.rental_id, rc.customer_id, i.film_id, rc.return_date,
         rc.rental_date + to_days(f.rental_duration) AS due_date
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id) x
WHERE coalesce(return_date, TIMESTAMP '2026-01-01 00:00:00') > due_date
"""


# --- rental_late_arrivals ------------------------------------------------------


def build_rental_late_arrivals(rental: DataFrame, threshold_hours: float = 72.0) -> DataFrame:
    """Rental rows delivered more than ``threshold_hours`` after the event they record."""
    event_time = F.when(_returned_ok(), F.col("return_date")).otherwise(F.col("rental_date"))
    late = hours_between(event_time, F.col("last_update"))
    return rental.select(
        "rental_id", "rental_date", "return_date", "last_update", late.alias("hours_late")
    ).where(F.col("hours_late") > threshold_hours)


def rental_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental rows delivered more than three days after the event they record."""
    return build_rental_late_arrivals(parquet_sources(spark, source_dir)["rental"])


RENTAL_LATE_ARRIVALS_SQL = """
SELECT * FROM (
  SELECT rental_id, rental_date, return_date, last_update,
         datediff('microsecond',
                  CASE WHEN return_date IS NOT NULL AND return_date >= rental_date THEN return_date
                       ELSE rental_date END, last_update) / 3600000000.0 AS hours_late
  FROM rental) x
WHERE hours_late > 72
"""


# --- running_rentals_by_customer -----------------------------------------------


def build_running_rentals_by_customer(rc: DataFrame) -> DataFrame:
    """Daily counts per customer first (partial aggregation absorbs a busy
    account), then a running sum over at most one row per day and customer."""
    daily = (
        rc.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", calendar_date("rental_date").alias("rental_day"))
        .agg(F.count(F.lit(1)).alias("day_rentals"))
    )
    running = Window.partitionBy("customer_id").orderBy("rental_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_rentals", F.sum("day_rentals").over(running))


def running_rentals_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and day: that day's rentals and the running total."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_running_rentals_by_customer(rc)


RUNNING_RENTALS_BY_CUSTOMER_SQL = _RC + """
SELECT customer_id, rental_day, day_rentals,
       sum(day_rentals) OVER (PARTITION BY customer_id ORDER BY rental_day) AS cumulative_rentals
FROM (SELECT customer_id, CAST(rental_date AS DATE) AS rental_day, count(*) AS day_rentals
      FROM rc WHERE customer_id IS NOT NULL GROUP BY 1, 2) d
"""


# --- store_daily_moving_average ------------------------------------------------


def build_store_daily_moving_average(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily rentals per copy's store with the trailing seven-calendar-day average.

    Days are counted first; the window then covers at most one row per store
    and day, with a range frame so days without rentals count as zero.
    """
    daily = (
        rentals_with_copy(rc, inventory)
        .groupBy("store_id", calendar_date("rental_date").alias("rental_day"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    week = Window.partitionBy("store_id").orderBy(F.unix_date("rental_day")).rangeBetween(-6, 0)
    return daily.withColumn("avg_7d", F.sum("rentals").over(week) / F.lit(7.0))


def store_daily_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rentals per store with the trailing seven-calendar-day average."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_store_daily_moving_average(rc, src["inventory"])


STORE_DAILY_MOVING_AVERAGE_SQL = _RC + """
SELECT store_id, rental_day, rentals,
       sum(rentals) OVER (PARTITION BY store_id ORDER BY rental_day
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT i.store_id, CAST(rc.rental_date AS DATE) AS rental_day, count(*) AS rentals
      FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id GROUP BY 1, 2) d
"""


# --- customer_cohorts ----------------------------------------------------------


def build_customer_cohorts(rc: DataFrame) -> DataFrame:
    """Distinct active customers per (first-rental month, months since).

    Customer-months are made distinct before the per-customer window, so a
    busy account contributes at most one row per month to it.
    """
    active = (
        rc.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("rental_date").alias("active_month"))
        .distinct()
    )
    cohort = F.min("active_month").over(Window.partitionBy("customer_id"))
    with_cohort = active.withColumn("cohort_month", cohort)
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    ).cast("int")
    return with_cohort.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention by first-rental month."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_customer_cohorts(rc)


CUSTOMER_COHORTS_SQL = _RC + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS m
             FROM rc WHERE customer_id IS NOT NULL),
  cohort AS (SELECT customer_id, min(m) AS c FROM active GROUP BY 1)
SELECT cohort.c AS cohort_month,
       CAST((year(active.m) - year(cohort.c)) * 12 + month(active.m) - month(cohort.c) AS INT) AS months_since,
       count(*) AS customers
FROM active JOIN cohort ON active.customer_id = cohort.customer_id
GROUP BY 1, 2
"""


# --- rentals_calendar_rollup ---------------------------------------------------


def build_rentals_calendar_rollup(rc: DataFrame) -> DataFrame:
    """Rentals per (year, quarter, month) with quarter, year and grand-total subtotals."""
    d = calendar_date("rental_date")
    parts = rc.select(
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
    )
    return parts.rollup("year", "quarter", "month").agg(F.count(F.lit(1)).alias("rentals"))


def rentals_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per month with quarter, year and grand-total subtotals."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date"])
    return build_rentals_calendar_rollup(rc)


RENTALS_CALENDAR_ROLLUP_SQL = _RC + """
SELECT CAST(year(rental_date) AS INT) AS year, CAST(quarter(rental_date) AS INT) AS quarter,
       CAST(month(rental_date) AS INT) AS month, count(*) AS rentals
FROM rc GROUP BY ROLLUP (1, 2, 3)
"""


# --- rentals_location_rollup ---------------------------------------------------


def build_rentals_location_rollup(
    rc: DataFrame, inventory: DataFrame, store: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Counts per store first, then the small location chain, then the rollup.

    The name travels with its id inside one struct, so rolling up the id rolls
    up the name with it and cities sharing a name stay apart.
    """
    per_store = rentals_with_copy(rc, inventory).groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    stores = store.select("store_id", "address_id").distinct()
    located = (
        per_store.join(stores, "store_id", "inner")
        .join(address.select("address_id", "city_id"), "address_id", "inner")
        .join(city.select("city_id", "city", "country_id"), "city_id", "inner")
        .join(country.select("country_id", "country"), "country_id", "inner")
    )
    rolled = located.rollup(
        F.struct("country_id", "country").alias("c"), F.struct("city_id", "city").alias("t"), "store_id"
    ).agg(F.sum("n").alias("rentals"))
    return rolled.select(
        F.col("c.country_id").alias("country_id"),
        F.col("c.country").alias("country"),
        F.col("t.city_id").alias("city_id"),
        F.col("t.city").alias("city"),
        "store_id",
        "rentals",
    )


def rentals_location_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per store, city and country, with subtotals."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["inventory_id"])
    return build_rentals_location_rollup(
        rc, src["inventory"], src["store"], src["address"], src["city"], src["country"]
    )


RENTALS_LOCATION_ROLLUP_SQL = _RC + """
, located AS (
  SELECT co.country_id, co.country, ci.city_id, ci.city, s.store_id
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id
  JOIN (SELECT DISTINCT store_id, address_id FROM store) s ON i.store_id = s.store_id
  JOIN address a ON s.address_id = a.address_id
  JOIN city ci ON a.city_id = ci.city_id
  JOIN country co ON ci.country_id = co.country_id)
SELECT country_id, CASE WHEN country_id IS NULL THEN NULL ELSE any_value(country) END AS country,
       city_id, CASE WHEN city_id IS NULL THEN NULL ELSE any_value(city) END AS city,
       store_id, count(*) AS rentals
FROM located GROUP BY ROLLUP (country_id, city_id, store_id)
"""


# --- rentals_language_rating_cube ----------------------------------------------


def build_rentals_language_rating_cube(
    rc: DataFrame, inventory: DataFrame, film: DataFrame, film_language: DataFrame
) -> DataFrame:
    """Rentals per (language, normalised rating) with every subtotal.

    Rentals are counted per film first; the film and language lookups and the
    cube then work on one row per film.
    """
    from reelhouse.functions import normalized_rating

    per_film = rentals_with_copy(rc, inventory).groupBy("film_id").agg(F.count(F.lit(1)).alias("n"))
    labelled = per_film.join(film.select("film_id", "language_id", "rating"), "film_id", "inner").join(
        film_language.select("language_id", F.rtrim("name").alias("language")), "language_id", "inner"
    )
    return (
        labelled.select("language", normalized_rating("rating").alias("rating"), "n")
        .cube("language", "rating")
        .agg(F.sum("n").alias("rentals"))
    )


def rentals_language_rating_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals by language and normalised rating with every subtotal."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["inventory_id"])
    return build_rentals_language_rating_cube(rc, src["inventory"], src["film"], src["film_language"])


RENTALS_LANGUAGE_RATING_CUBE_SQL = _RC + """
SELECT rtrim(l.name) AS language, coalesce(upper(trim(f.rating)), 'UNRATED') AS rating, count(*) AS rentals
FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN film_language l ON f.language_id = l.language_id
GROUP BY CUBE (1, 2)
"""


# --- rental_audit_sample -------------------------------------------------------

# Sample rule: a rental is chosen when xxhash64(rental_id) falls in 1 of 100 buckets.
AUDIT_BUCKETS = 100


def in_audit_sample(rental_id: F.Column) -> F.Column:
    """True for the one rental id in ``AUDIT_BUCKETS`` that the sample keeps."""
    return F.pmod(F.xxhash64(rental_id), F.lit(AUDIT_BUCKETS)) == 0


def build_rental_audit_sample(rental: DataFrame) -> DataFrame:
    """The choice depends on the id alone, so it is applied before deduplication
    and only the sampled one percent is shuffled."""
    return build_rental_current(rental.where(in_audit_sample(F.col("rental_id"))))


def rental_audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent sample of current rentals, chosen by rental id."""
    return build_rental_audit_sample(parquet_sources(spark, source_dir)["rental"])


# --- scan_query ----------------------------------------------------------------


def checkouts_between(rental: DataFrame, start: str, end: str) -> DataFrame:
    """Rental rows checked out in ``[start, end)``, with their customer."""
    ts = F.col("rental_date")
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return rental.where((ts >= lo) & (ts < hi)).select("rental_id", "rental_date", "customer_id")


def build_scan_query(src: Sources) -> DataFrame:
    """The 2024 checkouts, filtered by the source: a database evaluates the query
    itself, and a Parquet scan receives the range as a pushed filter."""
    from reelhouse.sources.tables import JdbcSources

    if isinstance(src, JdbcSources):
        return src.query(
            "SELECT rental_id, rental_date, customer_id FROM "
            f"{src._qualified('rental')} WHERE rental_date >= TIMESTAMP '2024-01-01 00:00:00' "
            "AND rental_date < TIMESTAMP '2025-01-01 00:00:00'"
        )
    return checkouts_between(src["rental"], "2024-01-01 00:00:00", "2025-01-01 00:00:00")


def scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2024 checkouts with their customer, filtered at the scan."""
    return build_scan_query(parquet_sources(spark, source_dir))


SCAN_QUERY_SQL = """
SELECT rental_id, rental_date, customer_id FROM rental
WHERE rental_date >= TIMESTAMP '2024-01-01 00:00:00' AND rental_date < TIMESTAMP '2025-01-01 00:00:00'
"""
