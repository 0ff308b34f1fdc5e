"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "transitlens",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the master and sizes come from the submit configuration;
    ``shuffle_partitions`` is only the starting point that AQE coalesces.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def input_bytes(spark: SparkSession, paths) -> int:
    """Total stored bytes under ``paths`` (a file-system listing; no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += fs.getContentSummary(p).getLength()
    return total


def size_input_splits(spark: SparkSession, total_bytes: int, cores: int,
                      max_split: int = 128 * 1024 * 1024, min_split: int = 1024 * 1024) -> int:
    """Sets the file split size so an input of ``total_bytes`` gives about two
    tasks per core, between ``min_split`` and ``max_split`` (Spark's default).

    Large inputs keep 128 MB splits; small ones are cut finer so every core
    scans.  Returns the split size chosen.
    """
    split = max(min_split, min(max_split, total_bytes // max(1, 2 * cores)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", str(min(split, 4 * 1024 * 1024)))
    return split


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is made and registered, so
    later calls agree on it.  On a cluster a missing setting is an error, since
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="transitlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared checkpoint root and reads it back, so it is computed once."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
