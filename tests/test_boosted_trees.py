"""Boosted trees that the whole cluster fits, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators import model as MD


def test_trees_know_all_rows_and_do_not_depend_on_partitions(spark, scratch):
    rows = spark.range(600).select("id", (F.col("id") % 10).cast("double").alias("x"), F.concat(F.lit("k"), F.col("id") % 3).alias("device"))
    rows = rows.withColumn("label", ((F.col("x") > 6) & (F.col("device") == "k1")).cast("int"))
    params = MD.BoostParams(rounds=3, max_depth=2, learning_rate=0.5, colsample=1.0)
    MD.fit_model(rows, params, ["x"], ["device"]).save(f"{scratch}/m")
    nodes = spark.read.parquet(f"{scratch}/m/pipeline/stages/*GBT*/data").select("treeID", "nodeData.*")
    # A tree learns from a part of the rows, but its nodes count all that reach them.
    assert [r.rawCount for r in nodes.where("id = 0").collect()] == [600] * 3
    params.subsample = 1.0
    one, many = (MD.score(MD.fit_model(rows.repartition(n), params, ["x"], ["device"]), rows).orderBy("id").collect() for n in (1, 5))
    assert [r.fraud_probability for r in one] == pytest.approx([r.fraud_probability for r in many])
    assert all((r.fraud_probability > 0.5) == (r.label == 1) for r in one)
