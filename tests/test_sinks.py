"""Metric history: a rerun replaces its row; retention drops old rows on read."""

import datetime as dt

from payrisk.sources.sinks import append_history, long_metrics, read_history


def _row(spark, start: str, value: float):
    return spark.createDataFrame([(dt.datetime.fromisoformat(start), value)], "run_start timestamp_ntz, accuracy double")


def test_rerun_replaces_and_retention_drops(spark, scratch):
    path = f"{scratch}/history"
    append_history(_row(spark, "2025-01-01 00:00:00", 0.5), path)
    append_history(_row(spark, "2025-03-01 00:00:00", 0.7), path)
    append_history(_row(spark, "2025-03-01 00:00:00", 0.9), path)
    rows = {r["run_start"].isoformat(): r["accuracy"] for r in spark.read.parquet(path).collect()}
    assert rows == {"2025-01-01T00:00:00": 0.5, "2025-03-01T00:00:00": 0.9}
    recent = read_history(spark, path, 30, now=dt.datetime(2025, 3, 15))
    assert [r["accuracy"] for r in recent.collect()] == [0.9]


def test_long_metrics(spark):
    wide = spark.createDataFrame([("test", 0.9, 0.1)], "split string, roc_auc double, f1 double")
    got = sorted(tuple(r) for r in long_metrics(wide, dataset_col="split").collect())
    assert got == [("test", "f1", 0.1), ("test", "roc_auc", 0.9)]


def test_score_table_rerun_replaces(spark, scratch):
    from payrisk.plans.models import append_scores

    schema = "payment_id long, model_version string, fraud_probability double, predicted_fraud int, risk_level string"
    first = spark.createDataFrame([(1, "m", 0.2, 0, "Low"), (2, "m", 0.9, 1, "Very High")], schema)
    again = spark.createDataFrame([(2, "m", 0.4, 0, "Medium")], schema)
    append_scores(first, f"{scratch}/scores")
    out = append_scores(again, f"{scratch}/scores")
    got = sorted((r["payment_id"], r["fraud_probability"]) for r in out.collect())
    assert got == [(1, 0.2), (2, 0.4)]
