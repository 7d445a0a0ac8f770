"""Per-customer and per-store time-sequence reports.

These depend on the order of a customer's rentals, so they are built on the
bucketed operators in ``reelhouse.operators.sequence``: a busy account's rows
are spread over tasks by (customer, day) instead of filling one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import calendar_date, micros_between
from reelhouse.operators.sequence import DAY_MINUTES, busiest_keys, gap_summary, max_running_total, sessions
from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.plans.reports import rentals_with_copy
from reelhouse.sources.tables import parquet_sources

VISIT_GAP_US = 30 * 60 * 1_000_000
HOUR_US = 3_600_000_000.0
DATA_FIRST_DAY = "2022-01-01"
DATA_LAST_DAY = "2025-12-31"

_RC = f"WITH rc AS ({RENTAL_CURRENT_SQL})\n"


def _renting(rc: DataFrame) -> DataFrame:
    return rc.where(F.col("customer_id").isNotNull())


# --- rental_gaps_by_customer ------------------------------------------------------


def build_rental_gaps_by_customer(rc: DataFrame, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """Per renting customer: rentals and the mean and longest gap in hours (NULL for one rental)."""
    g = gap_summary(_renting(rc), "customer_id", "rental_date", bucket_minutes)
    span_hours = micros_between(F.col("first"), F.col("last")) / F.lit(HOUR_US)
    return g.select(
        "customer_id",
        F.col("n").alias("rentals"),
        F.when(F.col("n") > 1, span_hours / (F.col("n") - 1)).alias("mean_gap_hours"),
        (F.col("max_gap_us") / F.lit(HOUR_US)).alias("max_gap_hours"),
    )


def rental_gaps_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: rentals and the mean and longest gap between consecutive rentals."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_rental_gaps_by_customer(rc)


RENTAL_GAPS_BY_CUSTOMER_SQL = _RC + """
, g AS (
  SELECT customer_id, rental_date,
         datediff('microsecond', lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date),
                  rental_date) AS gap
  FROM rc WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS rentals,
       CASE WHEN count(*) > 1
            THEN datediff('microsecond', min(rental_date), max(rental_date)) / 3600000000.0 / (count(*) - 1)
       END AS mean_gap_hours,
       max(gap) / 3600000000.0 AS max_gap_hours
FROM g GROUP BY 1
"""


# --- rental_visits ------------------------------------------------------------------


def build_rental_visits(rc: DataFrame, gap_us: int = VISIT_GAP_US, bucket_minutes: int = DAY_MINUTES) -> DataFrame:
    """Each renting customer's visits: rentals no more than ``gap_us`` apart form one visit."""
    s = sessions(_renting(rc), "customer_id", "rental_date", gap_us, bucket_minutes)
    return s.select(
        "customer_id",
        F.col("session_start").alias("visit_start"),
        F.col("session_end").alias("visit_end"),
        F.col("n").alias("rentals"),
    )


def rental_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's rentals grouped into shop visits split by gaps over thirty minutes."""
    rc = build_rental_current(parquet_sources(spark, source_dir)["rental"], ["rental_date", "customer_id"])
    return build_rental_visits(rc)


RENTAL_VISITS_SQL = _RC + """
, g AS (
  SELECT customer_id, rental_date,
         CASE WHEN lag(rental_date) OVER w IS NULL
                OR datediff('microsecond', lag(rental_date) OVER w, rental_date) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM rc WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date)),
  v AS (SELECT customer_id, rental_date,
               sum(s) OVER (PARTITION BY customer_id ORDER BY rental_date, s DESC ROWS UNBOUNDED PRECEDING) AS vid
        FROM g)
SELECT customer_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rentals
FROM v GROUP BY customer_id, vid
"""


# --- max_concurrent_rentals ---------------------------------------------------------


def build_max_concurrent_rentals(
    rc: DataFrame, bucket_minutes: int = DAY_MINUTES, busy: DataFrame | None = None
) -> DataFrame:
    """A rental is held from checkout (inclusive) to return (exclusive), or
    forever when not returned; a return not after checkout is never held.
    With ``busy`` customers, only theirs are split by time."""
    start, end = F.col("rental_date"), F.col("return_date")
    held = F.coalesce(end.isNull() | (end > start), F.lit(False))
    # A rental never held still counts as a change by 0, so that its customer is listed.
    checkout = F.struct(start.alias("t"), held.cast("int").alias("d"))
    give_back = F.struct(end.alias("t"), F.lit(-1).alias("d"))
    changes = F.when(end > start, F.array(checkout, give_back)).otherwise(F.array(checkout))
    events = _renting(rc).select("customer_id", F.inline(changes))
    peaks = max_running_total(events, "customer_id", "t", "d", bucket_minutes, busy)
    return peaks.select("customer_id", F.col("max_total").cast("bigint").alias("max_open"))


def max_concurrent_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the most rentals held at one instant."""
    rental = parquet_sources(spark, source_dir)["rental"]
    rc = build_rental_current(rental, ["rental_date", "customer_id"])
    return build_max_concurrent_rentals(rc, busy=busiest_keys(rental, "customer_id"))


MAX_CONCURRENT_RENTALS_SQL = _RC + """
, r AS (SELECT * FROM rc WHERE customer_id IS NOT NULL),
  e AS (SELECT customer_id, rental_date AS t, 1 AS d FROM r
        WHERE return_date IS NULL OR return_date > rental_date
        UNION ALL
        SELECT customer_id, return_date AS t, -1 AS d FROM r WHERE return_date > rental_date),
  run AS (SELECT customer_id,
                 sum(d) OVER (PARTITION BY customer_id ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS open
          FROM e)
SELECT c.customer_id, CAST(coalesce(m.max_open, 0) AS BIGINT) AS max_open
FROM (SELECT DISTINCT customer_id FROM r) c
LEFT JOIN (SELECT customer_id, max(open) AS max_open FROM run GROUP BY 1) m ON c.customer_id = m.customer_id
"""


# --- open_rentals_end_of_day --------------------------------------------------------


def build_open_rentals_end_of_day(
    rc: DataFrame, inventory: DataFrame, first_day: str = DATA_FIRST_DAY, last_day: str = DATA_LAST_DAY
) -> DataFrame:
    """Copies out at each day's end, per store, for every day in the range.

    A rental is out at the end of day d when it was checked out on or before d
    and returned after d (or never). Each such rental adds +1 on its checkout
    day and -1 on its return day; daily sums per store are pre-aggregated, a running
    sum over each store's change days gives the level, and each level is
    expanded over the days until the next change.
    """
    copies = rentals_with_copy(rc, inventory)
    out_day = calendar_date("rental_date")
    back_day = calendar_date("return_date")
    ever_out = copies.where(F.col("return_date").isNull() | (back_day > out_day))
    opens = ever_out.select("store_id", out_day.alias("day"), F.lit(1).alias("d"))
    closes = ever_out.where(F.col("return_date").isNotNull()).select(
        "store_id", back_day.alias("day"), F.lit(-1).alias("d")
    )
    daily = opens.unionByName(closes).groupBy("store_id", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("store_id").orderBy("day")
    levels = daily.withColumn("level", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    levels = levels.withColumn("next_day", F.lead("day").over(w))
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    span_from = F.greatest(F.col("day"), lo)
    span_to = F.least(F.coalesce(F.date_sub(F.col("next_day"), 1), hi), hi)
    spans = levels.where((F.col("level") > 0) & (span_from <= span_to))
    return spans.select(
        "store_id",
        F.explode(F.sequence(span_from, span_to)).alias("day"),
        F.col("level").cast("bigint").alias("open_rentals"),
    )


def open_rentals_end_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and day of 2022-2025, copies out with customers at the day's end."""
    src = parquet_sources(spark, source_dir)
    rc = build_rental_current(src["rental"], ["rental_date", "inventory_id"])
    return build_open_rentals_end_of_day(rc, src["inventory"])


OPEN_RENTALS_END_OF_DAY_SQL = _RC + """
, r AS (SELECT i.store_id, CAST(rc.rental_date AS DATE) AS out_day, CAST(rc.return_date AS DATE) AS back_day
        FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id),
  days AS (SELECT CAST(d AS DATE) AS day
           FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d))
SELECT r.store_id, days.day, count(*) AS open_rentals
FROM r JOIN days ON r.out_day <= days.day AND (r.back_day IS NULL OR r.back_day > days.day)
GROUP BY 1, 2
"""
