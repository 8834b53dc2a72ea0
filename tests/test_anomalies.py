"""Label-free anomaly scores: rank of known frauds, the exact limit and independence from labels and later payments."""

import math

import pytest
from pyspark.sql import functions as F

from payrisk.operators import evaluation as EV
from payrisk.operators.anomalies import AnomalyModel, anomaly_scores, score_limit
from payrisk.plans import models
from payrisk.sources.tables import load_payments


def test_unusual_payments_are_often_fraud(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    payments = load_payments(spark, data_dir)
    later = payments.where("adjusted_pmt_created_at >= timestamp_ntz'2025-03-15'")
    found = models.unsupervised_fraud_run(spark, data_dir, output_dir=scratch).checkpoint()
    assert found.count() == found.select("payment_id").distinct().count() == later.count()
    assert found.where("anomaly_score between 0 and 1").count() == found.count() and found.where("anomalous").count() > 0
    labelled = found.join(payments.select("payment_id", "fraud_flag"), "payment_id").withColumnRenamed("anomaly_score", "fraud_probability")
    assert EV.roc_auc(labelled).first()["roc_auc"] >= 0.75

    # Other labels and fewer later payments give the same rows.
    changed = payments.where("adjusted_pmt_created_at < timestamp_ntz'2025-03-20'").withColumn("fraud_flag", F.lit(1))
    changed.write.parquet(f"{scratch}/data/payments.parquet")
    again = models.unsupervised_fraud_run(spark, f"{scratch}/data", output_dir=f"{scratch}/again")
    assert again.exceptAll(found).count() == 0 < again.count()

    model = AnomalyModel.load(spark, f"{scratch}/model")
    known = anomaly_scores(model, models.model_table(payments, model.stats).where("adjusted_pmt_created_at < timestamp_ntz'2025-03-15'"))
    scores = sorted(r.anomaly_score for r in known.select("anomaly_score").collect())
    assert model.limit == scores[math.ceil(0.99 * len(scores)) - 1]


def test_limit_of_tied_and_missing_scores(spark):
    rows = spark.createDataFrame([(i, 0.2 if i < 7 else 0.5) for i in range(10)], "payment_id long, anomaly_score double")
    assert score_limit(rows, 0.7) == pytest.approx(0.2) and score_limit(rows, 0.71) == pytest.approx(0.5)
    assert score_limit(rows.limit(0), 0.9) is None
