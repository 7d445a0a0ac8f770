"""Copies of operational tables in lake folders: source extracts and rental exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import month_start
from reelhouse.plans.current import RENTAL_CURRENT_SQL, build_rental_current
from reelhouse.session import source_tag, work_dir
from reelhouse.sources.declared import SOURCE_TABLES
from reelhouse.sources.tables import Sources, parquet_sources


def extract(src: Sources, lake_root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Copy each source table whole into ``lake_root/<table>``, replacing earlier copies.

    Tables are read with their declared columns and types (a column that does
    not fit its declaration stops the job before anything is written for that
    table). Large tables are read in parallel: Parquet by file splits, JDBC by
    id-range slices. Returns (table_name, row_count), counted from the copies.
    """
    spark = src.spark
    counts = None
    for t in tables:
        path = f"{lake_root.rstrip('/')}/{t}"
        src.read(t).write.mode("overwrite").parquet(path)
        c = spark.read.parquet(path).groupBy().count()
        c = c.select(F.lit(t).alias("table_name"), F.col("count").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the ten source tables into lake folders with their declared schemas."""
    lake = work_dir(spark, "lake", source_tag(source_dir))
    return extract(parquet_sources(spark, source_dir), lake)


EXTRACT_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES
)


def export_by_month(rental: DataFrame, path: str) -> DataFrame:
    """Write current rentals with one folder per checkout month, replacing the
    whole earlier export, and read the export back.

    Range partitioning by (month, rental id) keeps each task's output to few
    month folders while splitting a busy month over several tasks."""
    rc = build_rental_current(rental).withColumn("month_start", month_start("rental_date"))
    (
        rc.repartitionByRange("month_start", "rental_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month_start")
        .parquet(path)
    )
    back = rental.sparkSession.read.parquet(path)
    return back.select(*[c for c in back.columns if c != "month_start"], F.col("month_start").cast("date"))


def rental_month_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export current rentals into month folders and read the export back."""
    path = work_dir(spark, "exports", source_tag(source_dir), "rental_by_month")
    return export_by_month(parquet_sources(spark, source_dir)["rental"], path)


RENTAL_MONTH_EXPORT_SQL = f"""
SELECT *, CAST(date_trunc('month', rental_date) AS DATE) AS month_start FROM ({RENTAL_CURRENT_SQL}) rc
"""
