"""Reports over scored payments: predictions, risk levels, triage and money at stake.

Inputs are distinct payments with a ``fraud_probability`` column (see
:func:`payrisk.sources.tables.scored_payments`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.columns import flag
from payrisk.operators.evaluation import metric_columns

SCORE = "fraud_probability"
TS = "adjusted_pmt_created_at"


def flag_predictions(df: DataFrame, threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """``predicted_fraud`` is 1 when the score is at least ``threshold``."""
    return df.withColumn("predicted_fraud", flag(F.col(score) >= threshold))


def risk_levels(df: DataFrame, threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """Binary prediction at ``threshold`` and the four-level band of the score."""
    return flag_predictions(df, threshold, score).withColumn("risk_level", C.risk_level(F.col(score)))


def high_risk_payments(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Payments whose score reaches ``threshold``: id, score, amount and consumer."""
    return df.where(F.col(SCORE) >= threshold).select("payment_id", SCORE, "amount", "hashed_consumer_id")


def review_queue(df: DataFrame, levels=("High", "Very High")) -> DataFrame:
    """Payments in the High and Very High bands (score above 0.6), for manual review."""
    d = risk_levels(df).where(F.col("risk_level").isin(*levels))
    return d.select("payment_id", TS, "amount", SCORE, "risk_level", "predicted_fraud")


def prediction_summary(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: totals, flagged counts and amounts, and payments per risk level (zeros included)."""
    s = F.col(SCORE)
    lvl = C.risk_level(s)
    amt = F.coalesce(F.col("amount"), F.lit(0))
    g = df.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(s >= threshold).alias("flagged_transactions"),
        F.sum(amt).alias("total_amount"),
        F.sum(F.when(s >= threshold, amt).otherwise(0)).alias("flagged_amount"),
        F.count_if(lvl == "Low").alias("low"),
        F.count_if(lvl == "Medium").alias("medium"),
        F.count_if(lvl == "High").alias("high"),
        F.count_if(lvl == "Very High").alias("very_high"),
    )
    return g.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in g.columns])


def risk_crosstab(df: DataFrame) -> DataFrame:
    """Counts by risk level and label (levels with payments; score 0 has no level)."""
    d = df.withColumn("risk_level", C.risk_level(F.col(SCORE))).where(F.col("risk_level").isNotNull())
    y = C.label()
    return d.groupBy("risk_level").agg(
        F.count_if(y == 0).cast("bigint").alias("label_0"), F.count_if(y == 1).cast("bigint").alias("label_1")
    )


def daily_predictions(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per date: predicted frauds, actual frauds, amount and volume."""
    return df.groupBy(F.to_date(TS).alias("payment_date")).agg(
        F.count_if(F.col(SCORE) >= threshold).cast("bigint").alias("predicted_frauds"),
        F.sum(C.label()).cast("bigint").alias("actual_frauds"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.count(F.lit(1)).alias("payments"),
    )


def score_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Counts per label in ``bins`` equal-width bins over the observed score range; the last bin is closed."""
    rng = df.agg(F.min(SCORE).alias("lo"), F.max(SCORE).alias("hi"))
    d = df.where(F.col(SCORE).isNotNull()).crossJoin(F.broadcast(rng))
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col(SCORE) - F.col("lo")) / width * bins).cast("int"), F.lit(bins - 1))
    )
    g = d.groupBy(b.alias("bin"), C.label().alias("label")).agg(
        F.count(F.lit(1)).alias("payments"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    )
    w = F.col("hi") - F.col("lo")
    return g.select(
        F.col("bin").cast("int"),
        "label",
        (F.col("lo") + F.col("bin") * w / bins).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * w / bins).alias("bin_hi"),
        "payments",
    )


def monetary_impact(df: DataFrame, threshold: float = 0.5, group=()) -> DataFrame:
    """Amounts prevented (flagged fraud), wrongly flagged, missed (unflagged fraud) and flagged."""
    f = F.col(SCORE) >= threshold
    y = C.label() == 1
    amt = F.coalesce(F.col("amount"), F.lit(0))

    def s(cond):
        return F.coalesce(F.sum(F.when(cond, amt).otherwise(0)), F.lit(0)).cast("bigint")

    return df.groupBy(*group).agg(
        s(f & y).alias("prevented"), s(f & ~y).alias("wrongly_flagged"), s(~f & y).alias("missed"), s(f).alias("flagged")
    )


def risk_distribution(df: DataFrame) -> DataFrame:
    """Per risk level (NULL level included): payments, share, amount and mean score."""
    d = df.withColumn("risk_level", C.risk_level(F.col(SCORE)))
    g = d.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.avg(SCORE).alias("mean_score"),
    )
    share = F.col("payments") / F.sum("payments").over(Window.partitionBy(F.lit(1)))
    return g.select("risk_level", "payments", share.alias("share"), "amount", "mean_score")


def window_patterns(df: DataFrame, width_hours: int = 1, threshold: float = 0.5) -> DataFrame:
    """Per fixed window (multiples of ``width_hours`` from 1970-01-01): payments, amount, mean score, flagged.

    Unscored payments (NULL score) count in volume and amount only.
    """
    start = C.truncate_ts(TS, width_hours * C.MICROS_PER_HOUR)
    return df.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
        F.avg(SCORE).alias("mean_score"),
        F.count_if(F.col(SCORE) >= threshold).cast("bigint").alias("flagged"),
    )


def daily_report(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per date: volume, predicted and actual frauds, money prevented / wrongly flagged / missed, metrics.

    One aggregate per date computes the confusion counts and the three sums together.
    """
    f = F.col(SCORE) >= threshold
    y = C.label() == 1
    amt = F.coalesce(F.col("amount"), F.lit(0))

    def money(cond):
        return F.coalesce(F.sum(F.when(cond, amt).otherwise(0)), F.lit(0)).cast("bigint")

    g = df.groupBy(F.to_date(TS).alias("payment_date")).agg(
        F.count_if(~f & ~y).alias("tn"), F.count_if(f & ~y).alias("fp"),
        F.count_if(~f & y).alias("fn"), F.count_if(f & y).alias("tp"),
        money(f & y).alias("prevented"), money(f & ~y).alias("wrongly_flagged"), money(~f & y).alias("missed"),
    )
    m = metric_columns(beta2=False)
    return g.select(
        "payment_date",
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint").alias("payments"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("predicted_frauds"),
        (F.col("tp") + F.col("fn")).cast("bigint").alias("actual_frauds"),
        "prevented",
        "wrongly_flagged",
        "missed",
        m["accuracy"].alias("accuracy"),
        m["precision"].alias("precision"),
        m["recall"].alias("recall"),
        m["f1"].alias("f1"),
    )


def changed_figures(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Every figure that differs between two daily reports: ``(payment_date, figure, before, after)``.

    All figures of a date that one report lacks are NULL there, and differ.
    """
    figures = [c for c in before.columns if c != "payment_date"]
    old, new = (
        report.select("payment_date", *[F.col(c).cast("double") for c in figures]).unpivot("payment_date", figures, "figure", side)
        for report, side in ((before, "before"), (after, "after"))
    )
    same = F.coalesce(F.abs(F.col("before") - F.col("after")) <= tolerance, F.col("before").isNull() & F.col("after").isNull())
    return old.join(new, ["payment_date", "figure"], "full").where(~same)


def rescore_comparison(scores: DataFrame, payments: DataFrame, old: str = "gbt_2025_02", new: str = "gbt_2025_03", threshold: float = 0.5) -> DataFrame:
    """Compare two model versions on the payments both scored: shift of scores and flag agreement.

    Score copies are dropped per (payment, version); each version's latest
    non-null score is paired by ``payment_id`` with a co-partitioned join.
    """
    s = scores.where(F.col("fraud_probability").isNotNull() & F.col("model_version").isin(old, new))
    per = s.groupBy("payment_id").agg(
        F.max_by(F.when(F.col("model_version") == old, F.col("fraud_probability")), F.when(F.col("model_version") == old, F.col("scored_at"))).alias("o"),
        F.max_by(F.when(F.col("model_version") == new, F.col("fraud_probability")), F.when(F.col("model_version") == new, F.col("scored_at"))).alias("n"),
    ).where(F.col("o").isNotNull() & F.col("n").isNotNull())
    ids = payments.select("payment_id").distinct()
    pairs = per.join(ids, "payment_id", "left_semi")
    fo, fn = F.col("o") >= threshold, F.col("n") >= threshold
    g = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("n") - F.col("o")).alias("mean_shift"),
        F.avg(F.abs(F.col("n") - F.col("o"))).alias("mean_abs_shift"),
        F.count_if(fo).alias("flagged_old"),
        F.count_if(fn).alias("flagged_new"),
        F.count_if(fo == fn).alias("agree"),
    )
    return g.select(*[F.col(c).cast("bigint") if c in ("pairs", "flagged_old", "flagged_new", "agree") else F.col(c) for c in g.columns])

