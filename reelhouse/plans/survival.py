"""How long rentals stay out, counting those that are not back yet correctly (Kaplan and Meier, 1958)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.sources.tables import parquet_sources

AS_OF = "2026-01-01 00:00:00"


def build_rental_return_survival(rc: DataFrame, inventory: DataFrame, film: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per allowed rental period and day with returns: rentals that reached the day, returned on it, and the share still out after it.

    Rentals are counted per period and day first, so the running totals see one row for each.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    known = rc.where((F.col("rental_date") <= end) & ~F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False)))
    known = known.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(film.select("film_id", "rental_duration"), "film_id")
    back = F.coalesce(F.col("return_date") <= end, F.lit(False))
    seconds = (F.when(back, F.col("return_date")).otherwise(end) - F.col("rental_date")).cast("interval second").cast("decimal(18,6)")
    days = known.groupBy("rental_duration", F.floor(seconds / 86400).cast("int").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(back).alias("returned")
    )
    by_day = Window.partitionBy("rental_duration").orderBy("day")
    days = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing)))
    stay = 1 - F.col("returned") / F.col("at_risk")
    days = days.withColumn("share_out", F.product(stay).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return days.where("returned > 0").select("rental_duration", "day", "at_risk", "returned", "share_out")


def rental_return_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rentals still out after each day, by the film's allowed rental period."""
    src = parquet_sources(spark, source_dir)
    return build_rental_return_survival(build_rental_current(src["rental"], ["rental_date", "inventory_id"]), src["inventory"], src["film"])


RENTAL_RETURN_SURVIVAL_SQL = f"""
WITH lengths AS (
  SELECT f.rental_duration, coalesce(rc.return_date <= TIMESTAMP '{AS_OF}', false) AS back,
    (epoch_us(CASE WHEN back THEN rc.return_date ELSE TIMESTAMP '{AS_OF}' END) - epoch_us(rc.rental_date)) // 86400000000 AS day
  FROM ({RENTAL_CURRENT_SQL}) rc JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE rc.rental_date <= TIMESTAMP '{AS_OF}' AND NOT coalesce(rc.return_date < rc.rental_date, false)
), days AS (SELECT rental_duration, day::INT AS day, count(*) AS n, count(*) FILTER (back) AS returned FROM lengths GROUP BY 1, 2
), risk AS (SELECT *, (sum(n) OVER (PARTITION BY rental_duration ORDER BY day DESC))::BIGINT AS at_risk FROM days)
SELECT * FROM (
  SELECT rental_duration, day, at_risk, returned,
    product(1 - returned / at_risk) OVER (PARTITION BY rental_duration ORDER BY day) AS share_out FROM risk
) WHERE returned > 0
"""
