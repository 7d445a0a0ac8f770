"""Alerts for rentals that pass their due date, raised while rental records keep arriving.

The stream's clock is the arrival time of its newest record. Each micro-batch takes the rentals still out
from the one before, moves the clock on, and raises an alert for each that the clock finds past its due date. Both the
alerts and the rentals still out are stored under the number of the micro-batch. One that is repeated after a
stop starts from the same rentals and writes over its own results, so no alert is lost or raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import source_tag, work_dir
from reelhouse.sinks.files import committed_subfolders
from reelhouse.sources.tables import parquet_sources
from reelhouse.streaming.rentals import rental_stream

RECORD = ("rental_id", "last_update", "rental_date", "return_date", "inventory_id", "customer_id")
ALERT_SCHEMA = "rental_id long, customer_id long, film_id long, due_date timestamp_ntz, alert_time timestamp_ntz"


def standing_records(records: DataFrame) -> DataFrame:
    """Each record once, with the time ``until`` which it stands: the arrival of the rental's next one, or NULL."""
    later = Window.partitionBy("rental_id").orderBy("last_update")
    once = records.select(*RECORD).dropDuplicates(["rental_id", "last_update"])
    return once.withColumn("until", F.lead("last_update").over(later))


def due_alerts(standing: DataFrame, allowed: DataFrame, now) -> DataFrame:
    """The first alert of each rental up to the time ``now``, inclusive.

    ``allowed`` has the film and the allowed days (``rental_duration``) of each copy. Rentals of other copies raise none.
    """
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration"))
    alerts = (
        standing.where(F.col("return_date").isNull())
        .join(allowed, "inventory_id")
        .withColumn("due_date", due)
        .withColumn("alert_time", F.greatest("due_date", "last_update"))
        .where((F.col("alert_time") <= F.lit(now)) & (F.col("until").isNull() | (F.col("alert_time") < F.col("until"))))
    )
    first = F.min(F.struct("alert_time", "due_date", "film_id", "customer_id")).alias("a")
    return alerts.groupBy("rental_id").agg(first).select(
        "rental_id", "a.customer_id", "a.film_id", "a.due_date", "a.alert_time"
    )


class OverdueAlerts:
    """Alerts and rentals still out, stored for each micro-batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, allowed: DataFrame):
        self.spark, self.path, self.allowed = spark, path.rstrip("/"), allowed

    def _batches(self, part: str, before: int | None = None) -> list[int]:
        found = committed_subfolders(self.spark, f"{self.path}/{part}", "batch=")
        numbers = sorted(int(name.split("=")[1]) for name in found)
        return [n for n in numbers if before is None or n < before]

    def alerts(self, before: int | None = None) -> DataFrame:
        """All alerts, or those of the micro-batches before one."""
        folders = [f"{self.path}/alerts/batch={n}" for n in self._batches("alerts", before)]
        reader = self.spark.read.schema(ALERT_SCHEMA)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], ALERT_SCHEMA)

    def take(self, arrived: DataFrame, batch: int) -> None:
        """``foreachBatch`` handler. Micro-batches come in order of arrival; one moment's records come together."""
        now = arrived.agg(F.max("last_update")).first()[0]
        if now is None:
            return
        records, earlier = arrived.select(*RECORD), self._batches("out", batch)
        if earlier:
            records = records.unionByName(self.spark.read.schema(records.schema).parquet(f"{self.path}/out/batch={earlier[-1]}"))
        standing = standing_records(records)
        alerts = due_alerts(standing, self.allowed, now).join(self.alerts(batch), "rental_id", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{self.path}/alerts/batch={batch}")
        out = standing.where(F.col("until").isNull() & F.col("return_date").isNull()).select(*RECORD)
        out = out.join(self.alerts(batch + 1), "rental_id", "left_anti")
        out.write.mode("overwrite").parquet(f"{self.path}/out/batch={batch}")


def run_overdue_alerts(stream: DataFrame, inventory: DataFrame, film: DataFrame, path: str) -> DataFrame:
    """Process every rental record available in ``stream``; returns all alerts raised so far.

    Alerts, rentals still out and the stream's progress are kept under ``path``, from which a later run goes on.
    """
    allowed = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    store = OverdueAlerts(stream.sparkSession, f"{path}/rentals", allowed)
    query = (
        stream.writeStream.foreachBatch(store.take)
        .option("checkpointLocation", f"{path}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.alerts()


def overdue_rental_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert for each rental that was still out when its due date passed, from the rental table read as a stream."""
    src = parquet_sources(spark, source_dir)
    path = work_dir(spark, "streams", source_tag(source_dir), "overdue_alerts")
    return run_overdue_alerts(rental_stream(spark, f"{source_dir}/rental.parquet"), src["inventory"], src["film"], path)


OVERDUE_RENTAL_ALERTS_SQL = """
WITH records AS (
  SELECT DISTINCT rental_id, last_update, rental_date, return_date, inventory_id, customer_id FROM rental),
standing AS (
  SELECT *, lead(last_update) OVER (PARTITION BY rental_id ORDER BY last_update) AS until,
         max(last_update) OVER () AS ending
  FROM records),
late AS (
  SELECT s.*, i.film_id, s.rental_date + to_days(f.rental_duration) AS due_date,
         greatest(s.last_update, s.rental_date + to_days(f.rental_duration)) AS alert_time
  FROM standing s JOIN inventory i ON s.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
  WHERE s.return_date IS NULL)
SELECT rental_id, customer_id, film_id, due_date, alert_time
FROM late
WHERE alert_time <= ending AND (until IS NULL OR alert_time < until)
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY alert_time, due_date, film_id, customer_id) = 1
"""
