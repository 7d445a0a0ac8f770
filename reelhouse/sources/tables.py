"""Readers for the ten source tables: Parquet folders, catalog tables and JDBC.

Each reader returns whole tables as lazy DataFrames with the declared columns
and types. Builders never read anything themselves; they take DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.declared import SOURCE_KEYS, check_declared, declared_schema


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Check the source against its declaration, then project and cast to it."""
    check_declared(table, df.schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_schema(table).fields])


class Sources:
    """Access to the source tables of one operational database copy."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def raw(self, table: str) -> DataFrame:
        """The table as the source stores it, every column included."""
        raise NotImplementedError

    def read(self, table: str) -> DataFrame:
        """The table with exactly its declared columns and types."""
        return _conform(self.raw(table), table)

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)


class ParquetSources(Sources):
    """One Parquet file or folder per table under ``root``.

    ``layout`` maps the table name to its path below ``root``; the default
    reads ``root/<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{table}.parquet"):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, table: str) -> str:
        return f"{self.root}/{self.layout.format(table=table)}"

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


class CatalogSources(Sources):
    """Tables registered in the session catalog under one schema."""

    def __init__(self, spark: SparkSession, schema: str):
        super().__init__(spark)
        self.schema = schema

    def raw(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{table}")


class JdbcSources(Sources):
    """Tables of a relational database, read in parallel slices over JDBC.

    Tables listed in ``slices`` are read as that many range slices of their
    id column, with bounds taken from the database; the others in one
    partition. Timestamps are read without a time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str | None = None,
        slices: Mapping[str, int] | None = None,
    ):
        super().__init__(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        self.slices = dict(slices or {})

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader

    def query(self, sql: str) -> DataFrame:
        """The result of ``sql``, evaluated by the database."""
        return self._reader().option("query", sql).load()

    def raw(self, table: str) -> DataFrame:
        name = self._qualified(table)
        n = self.slices.get(table, 1)
        if n <= 1:
            return self._reader().option("dbtable", name).load()
        key = SOURCE_KEYS[table]
        bounds = self.query(f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}").first()
        if bounds is None or bounds["lo"] is None:
            return self._reader().option("dbtable", name).load()
        return (
            self._reader()
            .option("dbtable", name)
            .option("partitionColumn", key)
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(bounds["hi"] + 1))
            .option("numPartitions", str(n))
            .load()
        )


def parquet_sources(spark: SparkSession, root: str) -> ParquetSources:
    """The source tables stored as ``root/<table>.parquet``."""
    return ParquetSources(spark, root)


class FrameSources(Sources):
    """Source tables given as DataFrames, e.g. rows staged by another job."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self.frames = dict(frames)

    def raw(self, table: str) -> DataFrame:
        return self.frames[table]
