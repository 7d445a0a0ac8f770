"""Ingest files as they land in a folder into a raw table, each file exactly once.

The landing folder is watched by a Structured Streaming file source that
reports only file paths (the ``binaryFile`` source without its content
column). The source's checkpoint records which files were handed out, so a
restarted ingest reads no file twice and skips none. For each micro-batch:

* a file whose columns fit the table's declared schema is read with that
  schema and its rows appended, unchanged, to the raw table;
* any other file is moved into the rejected folder and none of its rows load.

Each batch's rows go to a folder named by the batch id and are replaced if
the batch is replayed after a failure, so a replay never duplicates rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.files import move_into, path_exists
from reelhouse.sources.declared import declared_schema, schema_mismatches

BATCH = "ingest_batch"
# The fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


class LandingIngest:
    """A restartable ingest of ``table`` files from ``landing`` into ``raw``."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        raw: str,
        rejected: str,
        checkpoint: str,
        table: str = "rental",
        files_per_batch: int = 4,
    ):
        self.spark = spark
        self.landing = landing
        self.raw = raw.rstrip("/")
        self.rejected = rejected
        self.checkpoint = checkpoint
        self.table = table
        self.files_per_batch = files_per_batch

    def _new_files(self) -> DataFrame:
        return (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", self.files_per_batch)
            .load(self.landing)
            .select("path")
        )

    def _fits(self, path: str) -> bool:
        try:
            schema = self.spark.read.parquet(path).schema
        except AnalysisException:
            return False
        return not schema_mismatches(self.table, schema)

    def load_batch(self, files: DataFrame, batch_id: int) -> None:
        """Append the fitting files of one micro-batch; move the others aside.

        The batch holds at most ``files_per_batch`` paths, so they are listed
        on the driver.
        """
        paths = sorted(r.path for r in files.collect())
        present = [p for p in paths if path_exists(self.spark, p)]
        good = [p for p in present if self._fits(p)]
        for p in present:
            if p not in good:
                move_into(self.spark, p, self.rejected)
        if good:
            rows = self.spark.read.schema(declared_schema(self.table)).parquet(*good)
            rows.write.mode("overwrite").parquet(f"{self.raw}/{BATCH}={batch_id}")

    def run_available(self) -> None:
        """Ingest every file that has landed so far, then stop."""
        query = (
            self._new_files()
            .writeStream.foreachBatch(self.load_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def read_raw(self) -> DataFrame:
        """The raw table: every loaded row, repeats and versions kept."""
        schema = declared_schema(self.table)
        try:
            raw = self.spark.read.parquet(self.raw)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return raw.select(*[F.col(f.name) for f in schema.fields])
