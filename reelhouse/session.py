"""Session settings and the shared work folder.

Jobs that persist tables, progress or checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from reelhouse import __version__

# Settings that suit these jobs at any scale; callers may override them.
# Adaptive execution re-plans joins from measured sizes, splits skewed
# partitions and merges small ones towards the advisory size, so the shuffle
# partition count can be set high for the largest stage; 256 MB read splits
# and shuffle partitions keep task counts sane on very large inputs;
# requiring all grouping keys in the hash partitioning stops an aggregation
# from reusing a coarser (and possibly skewed) partitioning; the RocksDB state
# store keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a private temporary folder, as in tests; on a cluster a missing
    setting is an error, since a machine-local folder would lose data when an
    executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="reelhouse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, separate for each library
    version so that stored state is only ever resumed by the code that wrote it."""
    return "/".join([checkpoint_root(spark), "reelhouse", __version__, *parts])


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never used path under the shared folder for one run."""
    return work_dir(spark, "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def source_tag(path: str) -> str:
    """A short stable tag for a source location, to key stored state by source."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
