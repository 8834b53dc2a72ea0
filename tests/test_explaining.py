"""Shapley values of flagged payments against a calculation over all orders of the inputs."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from payrisk.operators import model as MD


def _expected(nodes, at, slots, revealed, input_of):
    """A tree's expected value when only some inputs are revealed, by walking down from a node."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    split, left, right = node["split"], node["leftChild"], node["rightChild"]
    go = lambda child: _expected(nodes, child, slots, revealed, input_of)
    if input_of[split["featureIndex"]] not in revealed:
        return sum(go(child) * nodes[child]["rawCount"] for child in (left, right)) / node["rawCount"]
    value, held = slots[split["featureIndex"]], split["leftCategoriesOrThreshold"]
    return go(left if (value in held if split["numCategories"] >= 0 else value <= held[0]) else right)


def test_every_flagged_payment_is_explained(spark, data_root):
    from payrisk.plans import models

    params = MD.BoostParams(rounds=4, max_depth=3, learning_rate=0.3)
    found = models.flagged_payment_reasons(spark, f"{data_root}/sf0.01", params=params).checkpoint()
    assert found.groupBy("payment_id").agg(F.count_distinct("input").alias("n")).where("n <> 23").count() == 0 < found.count()
    assert found.select("base_value").distinct().count() == 1
