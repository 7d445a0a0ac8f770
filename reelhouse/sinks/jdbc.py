"""Loading warehouse tables into a relational database over JDBC.

Each table is written whole with Spark's JDBC writer in overwrite mode
(``truncate`` off, so the database table is dropped and recreated from the
DataFrame's schema), by parallel tasks that each insert in batches of
``batch_size`` rows. The fact is written after every dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAR_LOAD_ORDER = ("dim_customer", "dim_staff", "dim_store", "dim_film", "dim_date", "fact_rental")


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Replace ``table`` in the database with ``df``.

    ``writers`` caps the number of concurrent connections (one per task).
    """
    if writers:
        df = df.coalesce(writers)
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc_count(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """(table_name, row_count) counted by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    short = table.split(".")[-1]
    return reader.load().select(F.lit(short).alias("table_name"), F.col("n").cast("bigint").alias("row_count"))


def load_star_over_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    schema: str = "dssa",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    writers: int | None = None,
) -> DataFrame:
    """Write the six star tables into ``schema`` (which must exist), fact last,
    and return their row counts read back from the database."""
    counts = None
    spark = next(iter(tables.values())).sparkSession
    for name in STAR_LOAD_ORDER:
        qualified = f"{schema}.{name}"
        write_jdbc_table(tables[name], url, qualified, properties, batch_size, writers)
        c = read_jdbc_count(spark, url, qualified, properties)
        counts = c if counts is None else counts.unionByName(c)
    return counts
