"""Session construction and the shared work folder used by jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Lookup tables below this many rows are broadcast; larger ones take a shuffle join.
SMALL_TABLE_ROWS = 1_000_000


def build_session(app: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so joins against small lookups become
    broadcasts at run time and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own; a cluster must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    path = f"{shared_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The written table cuts the lineage, so work behind it is not repeated and
    a lost executor costs only the tasks that read the table.
    """
    path = work_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
