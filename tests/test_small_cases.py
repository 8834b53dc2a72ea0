"""Hand-worked cases for the operators' edge rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from rows import one_consumer, payments, scored

from payrisk.functions import columns as C
from payrisk.operators import analytics as AN
from payrisk.operators import cleaning as CL
from payrisk.operators import evaluation as EV
from payrisk.operators import features as FT
from payrisk.operators import rules as RU
from payrisk.operators import scoring as SC


def by_id(df, col):
    return [r[col] for r in df.orderBy("payment_id").collect()]


def test_velocity_as_coded_and_as_intended(spark):
    df = one_consumer(spark)
    assert by_id(FT.shifted_velocity(df), "tx_count_1H") == [0, 1, 2, 3, 1]
    assert by_id(FT.prior_velocity(df), "tx_count_1H") == [0, 1, 2, 2, 0]


def test_trailing_row_mean_and_percentile(spark):
    df = one_consumer(spark)
    means = by_id(FT.trailing_row_mean(df), "amount_rolling_mean")
    assert means[0] == pytest.approx(6600.0)
    assert means[1:] == pytest.approx([1000.0, 3000.0, 3666.6667, 6666.6667], rel=1e-6)
    assert by_id(FT.amount_standing(df), "amount_percentile") == pytest.approx([0.2, 0.5, 0.5, 0.8, 1.0])


def test_hourly_volume_counts_empty_hours(spark):
    counts = FT.hourly_counts(one_consumer(spark)).orderBy("_h").select("payments").collect()
    assert [r[0] for r in counts] == [2, 2, 0, 0, 0, 1]


def test_curves_with_tied_scores(spark):
    df = scored(spark, [(0.9, 1), (0.9, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0)])
    assert EV.roc_auc(df).first()[0] == pytest.approx(0.666667, abs=1e-6)
    assert EV.average_precision(df).first()[0] == pytest.approx(0.588889, abs=1e-6)
    assert EV.pr_auc(df).first()[0] == pytest.approx(0.655556, abs=1e-6)


def test_published_confusion_counts(spark):
    cm = spark.createDataFrame([(28, 422, 0, 11714)], "tp long, fp long, fn long, tn long")
    m = cm.select(*[v.alias(k) for k, v in EV.metric_columns().items()]).first()
    assert round(m["accuracy"], 4) == 0.9653
    assert round(m["precision"], 4) == 0.0622
    assert round(m["f1"], 4) == 0.1172
    assert round(m["f2"], 4) == 0.2491


def test_classification_report_published_means(spark):
    pairs = [(0.9, 1)] * 28 + [(0.9, 0)] * 422 + [(0.1, 0)] * 11714
    rep = {r["class"]: r for r in EV.classification_report(scored(spark, pairs)).collect()}
    assert round(rep["macro avg"]["f1"], 4) == 0.5497
    assert round(rep["weighted avg"]["f1"], 4) == 0.9803


def test_boundaries(spark):
    df = payments(spark, [
        dict(payment_id=1, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=1.0, amount=5000,
             hashed_buyer_email="a", hashed_consumer_email="a"),
        dict(payment_id=2, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=2.0, amount=5001,
             hashed_buyer_email="a", hashed_consumer_email="b"),
        dict(payment_id=3, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=3.0, amount=10000,
             hashed_buyer_email="a"),
        dict(payment_id=4, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=4.0, amount=10001),
        dict(payment_id=5, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=float("nan")),
    ])
    filled = by_id(CL.impute_median(df, ["consumer_age"]), "consumer_age")
    assert filled == [1.0, 2.0, 3.0, 4.0, 2.5]
    assert by_id(FT.risk_bands(df), "amount_risk") == [0.0, 0.5, 0.5, 1.0, 0.0]
    assert by_id(FT.identity_features(df), "email_match") == [1, 0, 0, 0, 0]


def test_risk_levels_are_right_closed(spark):
    df = scored(spark, [(0.0, 0), (0.3, 0), (0.6, 0), (0.8, 0), (1.0, 0)])
    assert by_id(SC.risk_levels(df), "risk_level") == [None, "Low", "Medium", "High", "Very High"]


def test_account_age_bands(spark):
    hours = [-1, 0.99, 1, 24, None]
    rows = [
        dict(payment_id=i, adjusted_pmt_created_at="2021-04-26 00:00:00",
             adjusted_acc_created_at=None if h is None else dt.datetime(2021, 4, 26) - dt.timedelta(hours=h))
        for i, h in enumerate(hours)
    ]
    assert by_id(FT.time_features(payments(spark, rows)), "account_age_risk") == [1.0, 1.0, 0.5, 0.0, 0.0]


def test_consumer_age_band_edges(spark):
    df = payments(spark, [dict(payment_id=i, adjusted_pmt_created_at="2021-04-26 00:00:00", consumer_age=a)
                          for i, a in enumerate([24.0, 25.0, 60.0, 61.0])])
    assert by_id(FT.risk_bands(df), "consumer_age_risk") == [1.0, 0.0, 0.0, 1.0]


def test_constant_column_has_no_zscore_or_correlation(spark):
    df = payments(spark, [dict(payment_id=i, adjusted_pmt_created_at="2021-04-26 00:00:00", amount=100, fraud_flag=i % 2)
                          for i in range(4)])
    assert by_id(FT.amount_standing(df), "amount_zscore") == [None] * 4
    corr = {r["feature"]: r["correlation"] for r in AN.risk_correlations(df).collect()}
    assert corr["amount_risk"] is None


def test_no_missed_fraud_is_zero_and_no_positive_auc_is_null(spark):
    df = scored(spark, [(0.9, 1), (0.1, 0)])
    assert SC.monetary_impact(df).first()["missed"] == 0
    neg = scored(spark, [(0.9, 0), (0.1, 0)])
    assert EV.roc_auc(neg).first()[0] is None
    assert EV.threshold_metrics(neg).first()["precision"] == 0.0


def test_high_risk_alert_is_empty_below_threshold(spark):
    assert RU.high_risk_alert(scored(spark, [(0.5, 1), (0.7, 0)]), 0.8).count() == 0


def test_weekend_ratio_without_weekday_fraud_is_null(spark):
    df = payments(spark, [
        dict(payment_id=1, adjusted_pmt_created_at="2021-04-24 10:00:00", merchant_name="m", fraud_flag=1),
        dict(payment_id=2, adjusted_pmt_created_at="2021-04-26 10:00:00", merchant_name="m", fraud_flag=0),
    ])
    assert AN.merchant_weekend_ratio(df).first()["weekend_ratio"] is None


def test_peak_hours_without_fraud_are_the_earliest(spark):
    df = payments(spark, [dict(payment_id=i, adjusted_pmt_created_at=f"2021-04-26 {h:02d}:00:00", merchant_name="m", fraud_flag=0)
                          for i, h in enumerate([9, 3, 15, 1])])
    hours = [r["payment_hour"] for r in AN.merchant_peak_hours(df).orderBy("rank").collect()]
    assert hours == [1, 3, 9]


def test_time_risk_keeps_late_days(spark):
    df = payments(spark, [dict(payment_id=1, adjusted_pmt_created_at="2021-04-27 10:00:00", fraud_flag=1)])
    days = [r["bucket"] for r in AN.time_risk(df).where(F.col("dimension") == "day").collect()]
    assert days == [27]


def test_micros_round_trip_is_exact(spark):
    df = payments(spark, [dict(payment_id=1, adjusted_pmt_created_at="2025-03-09 02:30:00.123456")])
    r = df.select(C.from_micros(C.micros("adjusted_pmt_created_at")).alias("t"), "adjusted_pmt_created_at").first()
    assert r["t"] == r["adjusted_pmt_created_at"]
    assert not math.isnan(df.select(C.micros("adjusted_pmt_created_at")).first()[0])
