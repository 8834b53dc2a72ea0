"""Session helpers: cluster settings read from the running session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it. The
    setting must exist: a machine-local fallback would not survive the loss of
    an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/payrisk/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once: written as Parquet below the checkpoint root and read from there.

    Several statistics and joins can then read the columns that they need without
    computing, and shuffling, the rows again. The files stay for later readers.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held(df: DataFrame) -> DataFrame:
    """The rows of ``df``, persisted for several queries in at most one partition for each core.

    Shuffled rows would otherwise stay in every configured partition, and each query would start as many tasks.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist()


def build_session(app_name: str = "payrisk", master: str | None = None) -> SparkSession:
    """A session with the settings the operators are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions. Only keys that are absent are set,
    so a cluster's own configuration wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
