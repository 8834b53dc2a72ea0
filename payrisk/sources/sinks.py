"""Sinks: CSV exports, metric tables and the append-only metric history.

Writes are distributed (one file per task); paths are given by the caller and
should be shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import checkpoint_root
from payrisk.sources.tables import read_or_none

METRICS_SCHEMA = "dataset string, metric string, value double"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as a CSV folder with a header line per file."""
    df.write.mode(mode).option("header", True).csv(path)


def metrics_table(spark: SparkSession, metrics: Mapping[str, float | None], dataset: str) -> DataFrame:
    """Named metrics of one dataset as ``(dataset, metric, value)`` rows."""
    rows = [(dataset, k, None if v is None else float(v)) for k, v in metrics.items()]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def long_metrics(wide: DataFrame, dataset_col: str | None = None, dataset: str | None = None) -> DataFrame:
    """Unpivot a wide metrics row (one column per metric) into ``(dataset, metric, value)``."""
    ids = [dataset_col] if dataset_col else []
    value_cols = [c for c in wide.columns if c not in ids]
    w = wide.select(*ids, *[F.col(c).cast("double").alias(c) for c in value_cols])
    long = w.unpivot(ids, value_cols, "metric", "value")
    if dataset_col:
        return long.withColumnRenamed(dataset_col, "dataset")
    return long.select(F.lit(dataset).alias("dataset"), "metric", "value")


def append_history(history: DataFrame, path: str, run_key: str = "run_start") -> None:
    """Append metric rows to a history partitioned by run date, replacing a rerun's rows.

    Dynamic partition overwrite rewrites only the dates present in ``history``;
    rows of those dates from other runs are kept by unioning them back first,
    so rerunning a batch never duplicates its row.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    rows = history.withColumn("run_date", F.to_date(run_key))
    existing = read_or_none(spark, path)
    if existing is not None:
        dates = rows.select("run_date").distinct()
        keep = existing.join(F.broadcast(dates), "run_date", "left_semi").join(
            rows.select(run_key), run_key, "left_anti"
        )
        # materialize in the shared checkpoint folder before the partitions it read are replaced
        rows = keep.unionByName(rows.select(*keep.columns)).checkpoint(eager=True)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)


def read_history(spark: SparkSession, path: str, retention_days: int = 90, now: dt.datetime | None = None) -> DataFrame:
    """The metric history without rows older than ``retention_days`` (pruned by date partition)."""
    now = now or dt.datetime.now()
    cutoff = (now - dt.timedelta(days=retention_days)).date()
    return spark.read.parquet(path).where(F.col("run_date") >= F.lit(cutoff))
