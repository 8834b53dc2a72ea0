"""The configured alert rules, correlations and drift against plain calculations and the single rules."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from payrisk.operators.distributions import correlation_matrix, distribution_drift
from payrisk.plans import features as feature_jobs

#: Limits low enough that every rule fires on the small tables.
SETTINGS = {
    "alerting": {"alert_threshold": 0.5},
    "high_risk": {"critical_score": 0.1, "critical_min_amount": 5000, "consecutive_count": 2, "consecutive_window_hours": 48},
    "amount": {"single_limit": 20_000, "daily_limit": 15_000, "surge_pct": 100},
    "patterns": {"velocity_per_hour": 0, "new_account_hours": 48, "merchant_risk": 0.01},
    "volume": {"max_payments_per_window": 3, "surge_pct": 150},
}


def _ids(df, *where):
    return {r.payment_id for r in df.where(*where).collect()} if where else {r.payment_id for r in df.collect()}


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 5)) * [1, 1e6, 1, 1, 1] + [0, 1e9, 0, 0, 0]
    x[:, 2] += x[:, 0]
    x[:, 3] = 0.1
    x[rng.random(x.shape) < 0.2] = np.nan
    x[2:, 4] = np.nan
    cols = list("abcde")
    df = spark.createDataFrame([tuple(None if math.isnan(v) and i % 2 else float(v) for v in r) for i, r in enumerate(x)], ", ".join(f"{c} double" for c in cols)).repartition(4)
    found = {(r.column_a, r.column_b): r for r in correlation_matrix(df, cols).collect()}
    assert len(found) == 25
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            r = found[a, b]
            assert r.payments == len(both)
            if len(both) < 2 or np.ptp(both[:, i]) == 0 or np.ptp(both[:, j]) == 0:
                assert r.correlation is None
            else:
                assert r.correlation == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-9)


def test_correlation_job_covers_all_pairs(spark, data_root):
    found = {(r.column_a, r.column_b): r.correlation for r in feature_jobs.correlation_matrix(spark, f"{data_root}/sf0.001").collect()}
    assert len(found) == 400
    assert all(found[b, a] == pytest.approx(v) if v is not None else found[b, a] is None for (a, b), v in found.items())


def test_drift_equals_a_plain_calculation(spark):
    rng = np.random.default_rng(8)
    rows = [(d, None if rng.random() < 0.1 else float(rng.integers(0, 9) + (d == "2025-03-02")), None if rng.random() < 0.1 else str(rng.integers(0, 4)))
            for d in [None] * 200 + ["2025-03-01"] * 40 + ["2025-03-02"] * 30 for _ in range(1)]
    rows += [("2025-03-03", None, "only today"), ("2025-03-04", float("nan"), None)]
    df = spark.createDataFrame(rows, "day string, x double, t string").withColumn("unseen", F.when(F.col("day").isNotNull(), F.col("x"))).repartition(3)
    found = {(r.day, r.feature): (r.null_share, r.drift) for r in distribution_drift(df, "day", ["x", "unseen"], ["t"]).collect()}
    assert len(found) == 12
    base_x = [r[1] for r in rows if r[0] is None and r[1] is not None]
    base_t = [r[2] for r in rows if r[0] is None and r[2] is not None]
    for day in ("2025-03-01", "2025-03-02", "2025-03-03", "2025-03-04"):
        own = [r for r in rows if r[0] == day]
        x, t = [r[1] for r in own if r[1] is not None and not math.isnan(r[1])], [r[2] for r in own if r[2] is not None]
        assert found[day, "x"][0] == pytest.approx(1 - len(x) / len(own)) and found[day, "unseen"][1] is None
        share = lambda values, edge: sum(v <= edge for v in values) / len(values)
        assert found[day, "x"][1] == (pytest.approx(max(abs(share(x, e) - share(base_x, e)) for e in {*x, *base_x})) if x else None)
        gap = sum(abs(t.count(v) / len(t) - base_t.count(v) / len(base_t)) for v in {*t, *base_t}) / 2 if t else None
        assert found[day, "t"][1] == (pytest.approx(gap) if t else None)
    same = df.where("day is null").select(F.explode(F.array(F.lit(None).cast("string"), F.lit("d"))).alias("day"), "x", "t")
    assert {r.drift for r in distribution_drift(same, "day", ["x"], ["t"]).collect()} == {0.0}


def test_risk_weightings_are_compared_on_all_payments(spark, data_root):
    found = {r.weighting: r for r in feature_jobs.risk_score_comparison(spark, f"{data_root}/sf0.001").collect()}
    plain = feature_jobs.weighted_risk_score(spark, f"{data_root}/sf0.001")
    assert set(found) == {"report", "technical", "configured"}
    assert found["report"].flagged == plain.where("round(risk_score, 9) >= 0.5").count()
