"""A keyed sink for streaming updates: one row per key, latest value wins.

Each micro-batch's updated rows are written to their own folder named by the
batch id, replacing that folder if the batch is replayed after a failure, so
a restarted query never counts a batch twice. Reading takes, per key, the row
from the latest batch.

``compact`` folds everything up to the latest batch into one base folder;
later reads start from the newest base and, through partition pruning on the
batch id, list and read only the batches written after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.files import committed_subfolders

BATCH = "batch_id"
UPTO = "upto"


class KeyedUpsertSink:
    """Streaming updates stored per batch and read back as one row per key, latest batch winning."""
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_path = self.path + "__compacted"
        self.keys = list(keys)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store this batch's updated rows under its id."""
        updates.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _base(self) -> tuple[DataFrame | None, int]:
        complete = committed_subfolders(self.spark, self.base_path, f"{UPTO}=")
        if not complete:
            return None, -1
        upto = max(int(name.split("=", 1)[1]) for name in complete)
        base = self.spark.read.parquet(f"{self.base_path}/{UPTO}={upto}")
        return base.withColumn(BATCH, F.lit(upto)), upto

    def read(self) -> DataFrame | None:
        base, upto = self._base()
        changes = self._read(self.path)
        if changes is not None:
            changes = changes.where(F.col(BATCH) > upto)
        rows = changes if base is None else base if changes is None else base.unionByName(changes)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self) -> None:
        """Fold all stored batches into a new base folder.

        Does nothing when no batch arrived since the last base, so a base is
        never rewritten while it is being read. A base that an earlier run left
        incomplete is never read and is written anew.
        """
        changes = self._read(self.path)
        if changes is None:
            return
        last = changes.agg(F.max(BATCH)).first()[0]
        if last <= self._base()[1]:
            return
        self.read().write.mode("overwrite").parquet(f"{self.base_path}/{UPTO}={last}")
