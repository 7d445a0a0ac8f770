"""Writing built tables to the warehouse.

Three write modes, named for what they do to an existing table:

* ``replace`` drops and recreates the table, whatever its former columns;
* ``append`` adds rows, creating the table when absent;
* ``fail`` creates the table and raises if one already exists, leaving it
  untouched.

Targets are catalog tables (``schema.table``) or Parquet folders. Every catalog
table is created and replaced by ``Warehouse.publish``, which writes the new rows
whole beside the live ones and then points the table's name at them. A stopped or
failed run therefore leaves the old table, and never a partly written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
STAGING_SUFFIX = "__staging"

#: Table property that names the run which published the table.
RUN_PROPERTY = "published_by"


def spark_mode(mode: str) -> str:
    """The Spark save mode for one of ``replace``, ``append`` or ``fail``."""
    try:
        return WRITE_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}") from None


def write_table(df: DataFrame, name: str, mode: str = "replace") -> None:
    """Write ``df`` to the catalog table ``name`` (``schema.table``) in the given mode."""
    save_mode = spark_mode(mode)
    schema, table = name.replace("`", "").split(".")
    warehouse = Warehouse(df.sparkSession, schema)
    if mode != "replace" and warehouse.exists(table):
        df.write.mode(save_mode).format("parquet").saveAsTable(name)
    else:
        warehouse.publish(table, df)


def write_folder(df: DataFrame, path: str, mode: str = "replace", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet files under ``path`` in the given mode."""
    writer = df.write.mode(spark_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist; an existing one is left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{where}")


def write_to_schema(
    spark: SparkSession, df: DataFrame, schema: str, table: str, mode: str = "replace", location: str | None = None
) -> DataFrame:
    """Create ``schema`` when absent, write ``df`` as ``schema.table`` and read it back."""
    create_schema(spark, schema, location)
    write_table(df, f"`{schema}`.`{table}`", mode)
    return spark.table(f"`{schema}`.`{table}`")


class Warehouse:
    """A catalog schema holding the star tables.

    Each table has two folders, and its name points to one of them. ``publish``
    writes the other one whole, as ``<table>__staging``, and then moves the name
    over in one catalog step: readers see the old table or the new one, and
    those that have begun on the old files can finish. Only a table whose
    columns change is absent for a moment. Staging tables left by a stopped run
    are found by ``leftovers`` and overwritten by the next publish.
    """

    def __init__(self, spark: SparkSession, schema: str = "dssa", location: str | None = None):
        self.spark = spark
        self.schema = schema
        self.location = location

    def ensure_schema(self) -> None:
        create_schema(self.spark, self.schema, self.location)

    def qualified(self, table: str) -> str:
        return f"`{self.schema}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema}.{table}")

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.schema)]

    def leftovers(self) -> list[str]:
        """Staging tables left behind by a run that stopped before publishing."""
        return [t for t in self.tables() if t.endswith(STAGING_SUFFIX)]

    def run_of(self, table: str) -> str | None:
        """The run that published a table; None for an absent table or one written otherwise."""
        if not self.exists(table):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return dict(map(tuple, found)).get(RUN_PROPERTY)

    def _free_folder(self, table: str) -> str:
        """The one of the table's two folders that its name does not point to."""
        root = self.spark.catalog.getDatabase(self.schema).locationUri.rstrip("/")
        if self.exists(table):
            about = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
            if [r.data_type for r in about if r.col_name == "Location"][-1].endswith(f"/{table}__a"):
                return f"{root}/{table}__b"
        return f"{root}/{table}__a"

    def publish(self, table: str, df: DataFrame, run: str = "") -> None:
        """Replace ``table`` with the rows of ``df``, noting the ``run`` that did it."""
        name, staging, folder = self.qualified(table), self.qualified(table + STAGING_SUFFIX), self._free_folder(table)
        df.write.mode("overwrite").format("parquet").option("path", folder).saveAsTable(staging)
        if self.exists(table) and self.read(table).schema.simpleString() == self.spark.table(staging).schema.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{RUN_PROPERTY}' = '{run}')")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(
                f"CREATE TABLE {name} USING parquet LOCATION '{folder}' TBLPROPERTIES ('{RUN_PROPERTY}' = '{run}')"
            )
        # The staging table only names the files, which stay.
        self.spark.sql(f"DROP TABLE {staging}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))


def default_warehouse(spark: SparkSession, schema: str = "dssa") -> Warehouse:
    """The ``dssa`` schema.

    An existing schema is used where it is. A lasting catalog that lacks it
    chooses its place. A session-scoped catalog forgets its tables but not
    their files, so there the schema gets a folder of this application in the
    warehouse folder, where no earlier files are in the way.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        return Warehouse(spark, schema)
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Warehouse(spark, schema, location=f"{root}/{spark.sparkContext.applicationId}/{schema}.db")
