"""Branch operations reports: late returns, copies in short supply, the fact at
store-month grain, customers coming back after a long gap, late-arriving months,
copies checked out before their return, film payback, understaffed hours and
copies to move between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date, days_between, month_start
from reelhouse.operators.aggregates import latest_version
from reelhouse.operators.sequence import with_next
from reelhouse.plans.current import RENTAL_CURRENT_SQL, VERSION_COLUMNS, build_rental_current, rental_version_order
from reelhouse.plans.reports import rentals_with_copy
from reelhouse.plans.star import FACT_RENTAL_SQL, build_star
from reelhouse.sources.tables import parquet_sources

_RC = f"WITH rc AS ({RENTAL_CURRENT_SQL})\n"


# --- late_returns_by_store_month -------------------------------------------------------


def build_late_returns_by_store_month(rc: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per checkout month and copy's store: returned rentals, how many came back
    after the film's allowed period, their share, and their mean days late."""
    returned = rc.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
    rows = rentals_with_copy(returned, inventory).join(film.select("film_id", "rental_duration"), "film_id", "inner")
    due = F.timestamp_add("DAY", F.col("rental_duration"), F.col("rental_date"))
    late = F.col("return_date") > due
    counts = rows.groupBy(month_start("rental_date").alias("month_start"), "store_id").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.avg(F.when(late, days_between(due, F.col("return_date")))).alias("avg_days_late"),
    )
    return counts.select(
        "month_start", "store_id", "returned", "late", (F.col("late") / F.col("returned")).alias("late_share"),
        "avg_days_late",
    )


def late_returns_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of returns that came back after the due date, per store and month."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_late_returns_by_store_month(rc, src["inventory"], src["film"])


LATE_RETURNS_BY_STORE_MONTH_SQL = _RC + """
, r AS (
  SELECT CAST(date_trunc('month', rc.rental_date) AS DATE) AS month_start, i.store_id, rc.return_date,
         rc.rental_date + to_days(f.rental_duration) AS due
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  WHERE rc.return_date IS NOT NULL AND rc.return_date >= rc.rental_date)
SELECT month_start, store_id, count(*) AS returned, count(*) FILTER (WHERE return_date > due) AS late,
       count(*) FILTER (WHERE return_date > due) / count(*) AS late_share,
       avg(datediff('microsecond', due, return_date) / 86400000000.0) FILTER (WHERE return_date > due)
         AS avg_days_late
FROM r GROUP BY 1, 2
"""


# --- film_copy_shortfall --------------------------------------------------------------------


def build_film_copy_shortfall(
    rc: DataFrame, inventory: DataFrame
) -> DataFrame:
    """(store, film) pairs whose copies were all out at the end of at least one day.

    For every store and film: ``copies`` owned, ``peak_out`` (most copies out
    at any day's end up to the last day in the data) and ``days_all_out`` (days ending with no
    copy on the shelf). Out-counts come from +1/-1 changes per day, summed and
    run per (store, film) over its change days only, so the work follows the
    number of rentals, not stores x films x days.
    """
    copies = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    rows = rentals_with_copy(rc, inventory)
    out_day, back_day = calendar_date("rental_date"), calendar_date("return_date")
    ever_out = rows.where(F.col("return_date").isNull() | (back_day > out_day))
    changes = ever_out.select("store_id", "film_id", out_day.alias("day"), F.lit(1).alias("d")).unionByName(
        ever_out.where(F.col("return_date").isNotNull()).select(
            "store_id", "film_id", back_day.alias("day"), F.lit(-1).alias("d")
        )
    )
    daily = changes.groupBy("store_id", "film_id", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("store_id", "film_id").orderBy("day")
    levels = daily.withColumn("level", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    levels = levels.withColumn("next_day", F.lead("day").over(w))
    last_day = rows.agg(F.max(F.greatest(out_day, back_day))).first()[0]
    next_day = F.coalesce("next_day", F.date_add(F.lit(last_day).cast("date"), 1))
    spans = levels.select("store_id", "film_id", "level", F.datediff(next_day, "day").alias("span_days"))
    with_copies = spans.join(copies, ["store_id", "film_id"], "inner")
    summary = with_copies.groupBy("store_id", "film_id", "copies").agg(
        F.max("level").cast("bigint").alias("peak_out"),
        F.sum(F.when(F.col("level") >= F.col("copies"), F.col("span_days")).otherwise(0)).cast("bigint").alias(
            "days_all_out"
        ),
    )
    return summary.where(F.col("days_all_out") > 0)


def film_copy_shortfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films whose copies at a store were all out at some day's end, with how often."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_film_copy_shortfall(rc, src["inventory"])


FILM_COPY_SHORTFALL_SQL = _RC + """
, r AS (SELECT i.store_id, i.film_id, CAST(rc.rental_date AS DATE) AS out_day, CAST(rc.return_date AS DATE) AS back_day
        FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id),
  days AS (SELECT CAST(d AS DATE) AS day
           FROM (SELECT unnest(generate_series(CAST(min(out_day) AS TIMESTAMP),
                                               CAST(greatest(max(out_day), max(back_day)) AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS d FROM r) t),
  open AS (SELECT r.store_id, r.film_id, days.day, count(*) AS n
           FROM r JOIN days ON r.out_day <= days.day AND (r.back_day IS NULL OR r.back_day > days.day)
           GROUP BY 1, 2, 3),
  copies AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY 1, 2)
SELECT o.store_id, o.film_id, c.copies, max(o.n) AS peak_out, count(*) FILTER (WHERE o.n >= c.copies) AS days_all_out
FROM open o JOIN copies c ON o.store_id = c.store_id AND o.film_id = c.film_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE o.n >= c.copies) > 0
"""


# --- fact_rental_by_store_month ---------------------------------------------------------------


def build_fact_rental_by_store_month(fact: DataFrame) -> DataFrame:
    """The rental fact per store and month (``yyyymm``): counted rentals,
    distinct customers and distinct films."""
    return fact.groupBy("sk_store", (F.col("sk_date") / 100).cast("int").alias("month")).agg(
        F.sum("count_rentals").alias("rentals"),
        F.countDistinct("sk_customer").alias("customers"),
        F.countDistinct("sk_film").alias("films"),
    )


def fact_rental_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact rolled up to store and month, the grain dashboards read."""
    return build_fact_rental_by_store_month(build_star(parquet_sources(spark, source_dir)).fact_rental)


FACT_RENTAL_BY_STORE_MONTH_SQL = f"""
SELECT sk_store, CAST(sk_date // 100 AS INT) AS month, sum(count_rentals) AS rentals,
       count(DISTINCT sk_customer) AS customers, count(DISTINCT sk_film) AS films
FROM ({FACT_RENTAL_SQL}) f GROUP BY 1, 2
"""


# --- customer_reactivation ---------------------------------------------------------------------

LAPSE_DAYS = 90


def build_customer_reactivation(rc: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Every return of a customer after more than ``lapse_days`` days without a
    rental: the last rental before the gap, the first after it and the gap in
    days. The next-rental link is computed per (customer, day) bucket and
    stitched across days, so a busy account is never one task."""
    renting = rc.where(F.col("customer_id").isNotNull()).select("customer_id", "rental_date")
    linked = with_next(renting, "customer_id", "rental_date", "next_rental")
    gap = days_between("rental_date", "next_rental")
    return linked.where(gap > lapse_days).select(
        "customer_id",
        F.col("rental_date").alias("lapsed_from"),
        F.col("next_rental").alias("returned_at"),
        gap.alias("gap_days"),
    )


def customer_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who came back after more than ninety days without renting."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_customer_reactivation(rc)


CUSTOMER_REACTIVATION_SQL = _RC + """
, linked AS (
  SELECT customer_id, rental_date,
         lead(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS next_rental
  FROM rc WHERE customer_id IS NOT NULL)
SELECT customer_id, rental_date AS lapsed_from, next_rental AS returned_at,
       datediff('microsecond', rental_date, next_rental) / 86400000000.0 AS gap_days
FROM linked
WHERE datediff('microsecond', rental_date, next_rental) / 86400000000.0 > 90
"""


# --- rental_month_completeness -------------------------------------------------------------------


def build_rental_month_completeness(rental: DataFrame) -> DataFrame:
    """Per rental month, how many of its rentals became known in each calendar month.

    A rental becomes known with its earliest delivery, and its month is that of
    its latest version; both come from one aggregation by rental. The running
    totals then cover one row per pair of months.
    """
    rows = rental.select(*VERSION_COLUMNS, "rental_date")
    known = latest_version(rows, "rental_id", rental_version_order(), F.min("last_update").alias("known_at"))
    month_number = lambda ts: F.year(ts) * 12 + F.month(ts)
    counts = known.groupBy(
        month_start("rental_date").alias("month_start"),
        (month_number("known_at") - month_number("rental_date")).cast("int").alias("months_later"),
    ).agg(F.count(F.lit(1)).alias("new_rentals"))
    month = Window.partitionBy("month_start")
    so_far = month.orderBy("months_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("known_rentals", F.sum("new_rentals").over(so_far)).withColumn(
        "share_known", F.col("known_rentals") / F.sum("new_rentals").over(month)
    )


def rental_month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each month's rentals had arrived by the end of that month and of later ones."""
    return build_rental_month_completeness(parquet_sources(spark, source_dir)["rental"])


RENTAL_MONTH_COMPLETENESS_SQL = _RC + """
, known AS (SELECT rental_id, min(last_update) AS known_at FROM rental GROUP BY 1),
  counts AS (
  SELECT CAST(date_trunc('month', rc.rental_date) AS DATE) AS month_start,
         CAST(datediff('month', rc.rental_date, k.known_at) AS INT) AS months_later, count(*) AS new_rentals
  FROM rc JOIN known k ON rc.rental_id = k.rental_id GROUP BY 1, 2)
SELECT *, CAST(sum(new_rentals) OVER (PARTITION BY month_start ORDER BY months_later) AS BIGINT) AS known_rentals,
       sum(new_rentals) OVER (PARTITION BY month_start ORDER BY months_later)
         / sum(new_rentals) OVER (PARTITION BY month_start) AS share_known
FROM counts
"""


# --- copy_custody_conflicts ------------------------------------------------------------------------


def build_copy_custody_conflicts(rc: DataFrame) -> DataFrame:
    """Rentals whose copy went out again while they were not returned yet.

    One physical copy has only so many rentals, so ordering them per copy
    keeps every task small.
    """
    following = Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id")
    linked = rc.where(F.col("inventory_id").isNotNull()).select(
        "rental_id", "inventory_id", "customer_id", "rental_date", "return_date",
        F.lead("rental_id").over(following).alias("next_rental_id"),
        F.lead("rental_date").over(following).alias("next_rental_date"),
    )
    still_out = F.col("return_date").isNull() | (F.col("return_date") > F.col("next_rental_date"))
    return linked.where(F.col("next_rental_id").isNotNull() & still_out)


def copy_custody_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals whose copy was checked out again before their return was recorded."""
    rental = parquet_sources(spark, source_dir)["rental"]
    return build_copy_custody_conflicts(build_rental_current(rental, ["rental_date", "inventory_id", "customer_id"]))


COPY_CUSTODY_CONFLICTS_SQL = _RC + """
, linked AS (
  SELECT rental_id, inventory_id, customer_id, rental_date, return_date,
         lead(rental_id) OVER w AS next_rental_id, lead(rental_date) OVER w AS next_rental_date
  FROM rc WHERE inventory_id IS NOT NULL
  WINDOW w AS (PARTITION BY inventory_id ORDER BY rental_date, rental_id))
SELECT * FROM linked
WHERE next_rental_id IS NOT NULL AND (return_date IS NULL OR return_date > next_rental_date)
"""


# --- film_copy_payback -----------------------------------------------------------------------------


def build_film_copy_payback(rc: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per stocked film: its copies and rentals, what they earned and cost, and the ratio.

    Rentals are counted per copy before they meet the copies, and films are
    joined to one row per film.
    """
    per_copy = rc.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    stocked = inventory.select("inventory_id", "film_id").join(per_copy, "inventory_id", "left")
    per_film = stocked.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("n"), F.lit(0)).alias("rentals")
    )
    priced = film.select("film_id", "title", "rental_rate", "replacement_cost").join(per_film, "film_id")
    revenue, copy_cost = F.col("rentals") * F.col("rental_rate"), F.col("copies") * F.col("replacement_cost")
    return priced.select(
        "film_id", "title", "copies", "rentals", revenue.alias("revenue"), copy_cost.alias("copy_cost"),
        F.try_divide(revenue, copy_cost).alias("payback"),
    )


def film_copy_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each stocked film's rentals earned against what its copies cost to replace."""
    src = parquet_sources(spark, source_dir)
    return build_film_copy_payback(build_rental_current(src["rental"], ["inventory_id"]), src["inventory"], src["film"])


FILM_COPY_PAYBACK_SQL = _RC + """
, copies AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1),
  rented AS (SELECT i.film_id, count(*) AS rentals FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id GROUP BY 1)
SELECT f.film_id, f.title, c.copies, coalesce(r.rentals, 0) AS rentals,
       coalesce(r.rentals, 0) * f.rental_rate AS revenue, c.copies * f.replacement_cost AS copy_cost,
       coalesce(r.rentals, 0) * f.rental_rate / nullif(c.copies * f.replacement_cost, 0) AS payback
FROM film f JOIN copies c ON f.film_id = c.film_id LEFT JOIN rented r ON f.film_id = r.film_id
"""


# --- store_staffing_gaps ---------------------------------------------------------------------------


def build_store_staffing_gaps(rc: DataFrame, inventory: DataFrame, staff: DataFrame) -> DataFrame:
    """Per copy's store, weekday (1 = Monday) and hour: rentals, the store's active clerks, and rentals per clerk.

    Hours of a store without active clerks stay, with no ratio.
    """
    busy = rentals_with_copy(rc, inventory).groupBy(
        "store_id",
        (F.weekday("rental_date") + 1).cast("int").alias("weekday"),
        F.hour("rental_date").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("rentals"))
    clerks = staff.where("active").groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    staffed = busy.join(clerks, "store_id", "left").withColumn("active_clerks", F.coalesce("n", F.lit(0)).cast("bigint"))
    return staffed.drop("n").withColumn("rentals_per_clerk", F.try_divide("rentals", "active_clerks"))


def store_staffing_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per active clerk for each store and hour of the week."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_store_staffing_gaps(rc, src["inventory"], src["staff"])


STORE_STAFFING_GAPS_SQL = _RC + """
, busy AS (
  SELECT i.store_id, CAST(isodow(rc.rental_date) AS INT) AS weekday, CAST(hour(rc.rental_date) AS INT) AS hour,
         count(*) AS rentals
  FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id GROUP BY 1, 2, 3),
  clerks AS (SELECT store_id, count(*) AS n FROM staff WHERE active GROUP BY 1)
SELECT b.*, coalesce(c.n, 0) AS active_clerks, b.rentals / c.n AS rentals_per_clerk
FROM busy b LEFT JOIN clerks c ON b.store_id = c.store_id
"""


# --- film_copy_transfers ---------------------------------------------------------------------


def copy_targets(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """How many copies of a film each of its stores has and should have.

    A film's copies are dealt in proportion to the rentals of each store's copies. Copies left over after rounding
    down go one each to the stores with the greatest remainders, then the smallest ids. Films never rented are left out.
    """
    rented = rc.where("inventory_id IS NOT NULL").groupBy("inventory_id").agg(F.count("*").alias("rentals"))
    held = inventory.select("inventory_id", "film_id", "store_id").join(rented, "inventory_id", "left")
    held = held.groupBy("film_id", "store_id").agg(
        F.count("*").alias("copies"), F.coalesce(F.sum("rentals"), F.lit(0)).alias("rentals")
    )
    film = Window.partitionBy("film_id")
    held = held.withColumn("all_rentals", F.sum("rentals").over(film)).withColumn("all_copies", F.sum("copies").over(film))
    shares = held.where("all_rentals > 0").selectExpr(
        "*", "all_copies * rentals DIV all_rentals AS whole", "all_copies * rentals % all_rentals AS remainder"
    )
    left_over = F.col("all_copies") - F.sum("whole").over(film)
    turn = F.row_number().over(film.orderBy(F.desc("remainder"), "store_id"))
    target = F.col("whole") + (turn <= left_over).cast("long")
    return shares.select("film_id", "store_id", "copies", target.alias("target"))


def build_film_copy_transfers(rc: DataFrame, inventory: DataFrame) -> DataFrame:
    """Moves after which every store has its target of each film.

    A film's surplus copies are numbered by giving store and its missing ones by receiving store. Between two numbers at
    which a store's turn begins, giver and receiver stay the same, so one pass over these numbers finds all moves.
    """
    spare = F.col("copies") - F.col("target")
    off = copy_targets(rc, inventory).withColumn("spare", spare).where("spare <> 0").withColumn("gives", F.col("spare") > 0)
    before = Window.partitionBy("film_id", "gives").orderBy("store_id").rowsBetween(Window.unboundedPreceding, -1)
    turns = off.withColumn("start", F.coalesce(F.sum(F.abs("spare")).over(before), F.lit(0)))
    turns = turns.groupBy("film_id", "start").agg(
        F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("receiver"),
        F.sum(F.when(F.col("gives"), F.col("spare"))).alias("given"),
    )
    film = Window.partitionBy("film_id")
    order = film.orderBy("start")
    stop = F.coalesce(F.lead("start").over(order), F.sum("given").over(film))
    return turns.select(
        F.col("film_id").cast("long"),
        F.last("giver", ignorenulls=True).over(order).cast("long").alias("from_store_id"),
        F.last("receiver", ignorenulls=True).over(order).cast("long").alias("to_store_id"),
        (stop - F.col("start")).alias("copies"),
    )


def film_copy_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies to move between stores, so that each has the share of a film's copies that it has of the film's rentals."""
    src = parquet_sources(spark, source_dir)
    return build_film_copy_transfers(build_rental_current(src["rental"], ["inventory_id"]), src["inventory"])


FILM_COPY_TRANSFERS_SQL = _RC + """
, held AS (
  SELECT i.film_id, i.store_id, count(DISTINCT i.inventory_id) AS copies, count(rc.rental_id) AS r
  FROM inventory i LEFT JOIN rc ON rc.inventory_id = i.inventory_id GROUP BY 1, 2)
, film_total AS (SELECT film_id, sum(copies)::BIGINT AS c, sum(r)::BIGINT AS total FROM held GROUP BY 1 HAVING sum(r) > 0)
, share AS (SELECT held.*, c, c * r // total AS whole, c * r % total AS rest FROM held JOIN film_total USING (film_id))
, goal AS (
  SELECT film_id, store_id, copies, whole + CASE WHEN
           row_number() OVER (PARTITION BY film_id ORDER BY rest DESC, store_id)
           <= c - sum(whole) OVER (PARTITION BY film_id) THEN 1 ELSE 0 END AS target
  FROM share)
, giving AS (
  SELECT film_id, store_id, unnest(range(copies - target)) AS k FROM goal WHERE copies > target)
, missing AS (
  SELECT film_id, store_id, unnest(range(target - copies)) AS k FROM goal WHERE copies < target)
, g AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY store_id, k) AS n FROM giving)
, m AS (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY store_id, k) AS n FROM missing)
SELECT g.film_id, g.store_id AS from_store_id, m.store_id AS to_store_id, count(*) AS copies
FROM g JOIN m ON g.film_id = m.film_id AND g.n = m.n GROUP BY 1, 2, 3
"""
