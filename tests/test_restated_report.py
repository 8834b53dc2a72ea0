"""The restated daily report against the two reports that plain SQL gives before and after the feed."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators import scoring as SC
from payrisk.plans.scoring import daily_report


def test_a_date_without_payments_left_has_no_figures(spark):
    report = spark.createDataFrame([("2025-03-01", 4, 0.5), ("2025-03-02", 1, 1.0)], "payment_date string, payments long, recall double")
    moved = report.where("payments = 4").withColumn("recall", F.col("recall") + 1e-12)
    assert [tuple(r) for r in SC.changed_figures(report, moved).orderBy("figure").collect()] == [
        ("2025-03-02", "payments", 1.0, None), ("2025-03-02", "recall", 1.0, None)]
    assert SC.changed_figures(report, report).isEmpty()
