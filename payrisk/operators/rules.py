"""Business rules, alerts and decisions.

Alert operators return rows, never driver-side lists. Rules that need a
consumer's or IP's recent history reuse the scalable windows of
:mod:`payrisk.operators.features`; thresholds are parameters whose defaults are
the monitoring configuration's values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions import columns as C
from payrisk.functions.columns import MICROS_PER_HOUR, flag
from payrisk.functions.ordering import keyed_prefix, previous_rows
from payrisk.operators import features as FT

SCORE = "fraud_probability"
TS = FT.TS
US = FT.US

# Business rule names, in the order they are reported.
RULE_NEW_ACCOUNT = "New Account High Amount"
RULE_VELOCITY = "High Transaction Velocity"
RULE_IDENTITY = "Identity Mismatch"


def high_risk_alert(scored: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every payment scoring at or above ``threshold``, with the alert's count and total amount on each row.

    The totals are one aggregate row broadcast to the alert rows; no rows
    come back when nothing reaches the threshold.
    """
    hits = scored.where(F.col(SCORE) >= threshold).select("payment_id", "amount", SCORE)
    tot = hits.agg(
        F.count(F.lit(1)).alias("alert_payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("alert_amount")
    )
    return hits.crossJoin(F.broadcast(tot))


def _violation_inputs(df: DataFrame, velocity_width: int = MICROS_PER_HOUR) -> DataFrame:
    d = FT.prior_velocity(df, {"_c1h": velocity_width})
    return FT.identity_features(d).withColumn("_age_h", C.account_age_hours(TS, FT.ACC))


def violations_column(age_hours: float = 24, amount: float = 10_000, velocity: int = 3) -> Column:
    """The broken rules in a fixed order; needs ``_age_h``, ``_c1h`` and the identity flags."""
    return F.array_compact(
        F.array(
            F.when((F.col("_age_h") < age_hours) & (F.col("amount") > amount), F.lit(RULE_NEW_ACCOUNT)),
            F.when(F.col("hashed_consumer_id").isNotNull() & (F.col("_c1h") > velocity), F.lit(RULE_VELOCITY)),
            F.when(F.col("identity_mismatch") == 1, F.lit(RULE_IDENTITY)),
        )
    )


def rule_violations(df: DataFrame, age_hours: float = 24, amount: float = 10_000, velocity: int = 3) -> DataFrame:
    """Per payment, the business rules it breaks: new account with a high amount, high
    velocity (more than ``velocity`` other payments in the previous hour), identity mismatch."""
    d = _violation_inputs(df)
    return d.withColumn("violations", violations_column(age_hours, amount, velocity)).drop("_c1h", "_age_h")


def decide(scored: DataFrame, threshold: float = 0.7, use_rules: bool = True) -> DataFrame:
    """Accept or reject from the score and, with ``use_rules``, the business rules.

    Pass rows that already carry ``violations`` (from :func:`rule_violations`
    over all payments) when only some payments are scored: velocity must count
    every payment of the consumer, scored or not.
    """
    d = scored if "violations" in scored.columns else rule_violations(scored)
    n = F.size("violations")
    reject = F.col(SCORE) >= threshold
    if use_rules:
        reject = reject | (n > 0)
    return d.withColumns(
        {"violation_count": n.cast("int"), "decision": F.when(reject, F.lit("reject")).otherwise(F.lit("accept"))}
    )


def prior_fraud_link(df: DataFrame, keys: Sequence[str] = ("hashed_ip",), label_delay_us: int = 0) -> DataFrame:
    """Per payment and key: 1 when the key had a fraud strictly before this payment, else 0.

    Each key's first fraud time is an aggregate over fraud rows only (a small
    share of the data), joined back on the key. ``label_delay_us`` requires the
    earlier fraud to be that much older, for labels that arrive late.
    """
    d = FT.with_us(df)
    for key in keys:
        out = "ip_prior_fraud" if key == "hashed_ip" else f"{key}_prior_fraud"
        first = (
            d.where((C.label() == 1) & F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(US).alias("_first_fraud"))
        )
        d = d.join(first, key, "left")
        d = d.withColumn(out, flag(F.col("_first_fraud") + F.lit(label_delay_us) < F.col(US))).drop("_first_fraud")
    return d


def heuristic_flag(df: DataFrame) -> DataFrame:
    """Rule-only suspicion: any business rule breaks, or the IP was linked to an earlier fraud."""
    d = rule_violations(prior_fraud_link(df))
    return d.withColumn("suspicious", flag((F.size("violations") > 0) | (F.col("ip_prior_fraud") == 1)))


def window_kpis(df: DataFrame, width_hours: int = 1) -> DataFrame:
    """Per window: volume, share of accounts under 24 hours, mean amount and fraud rate."""
    start = C.truncate_ts(TS, width_hours * MICROS_PER_HOUR)
    age = C.account_age_hours(TS, FT.ACC)
    return df.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.avg(flag(age < 24)).alias("new_account_rate"),
        F.avg("amount").alias("avg_amount"),
        F.avg(C.label()).alias("fraud_rate"),
    )


def volume_alert(df: DataFrame, limit: int = 1000, width_hours: int = 1) -> DataFrame:
    """Windows (aligned to the hour) whose payment count is strictly above ``limit``."""
    k = window_kpis(df, width_hours).where(F.col("volume") > limit)
    return k.select("window_start", F.col("volume").alias("payments"), F.lit(int(limit)).cast("bigint").alias("limit_value"))


# KPI alert limits per hourly window (volume, share of new accounts, mean amount, fraud rate).
KPI_LIMITS = {"volume": 1159.0, "new_account_rate": 1.509, "avg_amount": 44505.0, "fraud_rate": 0.0125}


def kpi_alerts(kpis: DataFrame, limits: Mapping[str, float] | None = None) -> DataFrame:
    """One row per (window, KPI) whose value is strictly above its limit."""
    limits = dict(limits or KPI_LIMITS)
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("observed"), F.lit(float(v)).alias("limit_value"))
            for k, v in limits.items()
        ]
    )
    long = kpis.select("window_start", F.inline(entries))
    return long.where(F.col("observed") > F.col("limit_value"))


def critical_alerts(scored: DataFrame, score: float = 0.9, amount: float = 10_000) -> DataFrame:
    """Payments with both a very high score and a large amount."""
    return scored.where((F.col(SCORE) >= score) & (F.col("amount") >= amount)).select(
        "payment_id", "hashed_consumer_id", "amount", SCORE
    )


def consecutive_alerts(scored: DataFrame, n: int = 3, score: float = 0.9, width_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Payments that close a run of ``n`` consecutive high-risk payments by one consumer within ``width``.

    ``scored`` holds every payment, with a NULL score for unscored ones (they
    count as not high-risk). The ``n - 1`` previous payments come from
    :func:`previous_rows`, which works per (consumer, day) block.
    """
    d = FT.with_us(scored).where(F.col("hashed_consumer_id").isNotNull())
    d = previous_rows(d, "hashed_consumer_id", US, "payment_id", [SCORE, TS], n - 1)
    prev_hi = F.aggregate(
        F.col("_prev"), F.lit(True), lambda acc, x: acc & F.coalesce(x[SCORE] >= score, F.lit(False))
    )
    first = F.col("_prev")[0]
    hit = (
        (F.size("_prev") == n - 1)
        & prev_hi
        & F.coalesce(F.col(SCORE) >= score, F.lit(False))
        & (F.col(US) - first["_u"] <= width_us)
    )
    return d.where(hit).select("payment_id", "hashed_consumer_id", first[TS].alias("first_payment_at"))


def volume_surge(df: DataFrame, pct: float = 200, baseline_hours: int = 168) -> DataFrame:
    """Hours whose volume is more than ``pct`` percent above the mean of the previous ``baseline_hours``.

    The window runs over the gap-filled hourly series, whose length is bounded
    by the time span, not by the number of payments.
    """
    h = FT.hourly_counts(df)
    w = Window.orderBy("_h").rowsBetween(-baseline_hours, -1)
    h = h.withColumn("baseline", F.avg("payments").over(w))
    out = h.where(F.col("baseline").isNotNull() & (F.col("payments") > F.col("baseline") * (1 + pct / 100.0)))
    return out.select(C.from_micros("_h").alias("hour_start"), "payments", "baseline")


def amount_limits(df: DataFrame, single: float = 100_000, daily: float = 1_000_000) -> DataFrame:
    """Payments above the single limit, and payments that take the consumer's running daily total above the daily limit."""
    d = FT.with_us(df)
    day = F.when(F.col("hashed_consumer_id").isNotNull(), F.struct("hashed_consumer_id", F.to_date(TS).alias("day")))
    d = keyed_prefix(d, day, US, "payment_id", {"_running": F.col("amount")}, inclusive=True, block_us=MICROS_PER_HOUR)
    entries = F.array(
        F.struct(
            F.lit("single").alias("rule"),
            F.col("amount").cast("bigint").alias("observed"),
            F.lit(int(single)).cast("bigint").alias("limit_value"),
            (F.col("amount") > single).alias("_fire"),
        ),
        F.struct(
            F.lit("daily").alias("rule"),
            F.col("_running").cast("bigint").alias("observed"),
            F.lit(int(daily)).cast("bigint").alias("limit_value"),
            (F.col("amount").isNotNull() & (F.col("_running") > daily)).alias("_fire"),
        ),
    )
    long = d.select("payment_id", F.inline(entries))
    return long.where(F.col("_fire")).drop("_fire")


def amount_surge(df: DataFrame, pct: float = 300) -> DataFrame:
    """Payments whose amount is more than ``pct`` percent above the consumer's earlier mean.

    The earlier mean comes from per-consumer running sums over day blocks, so
    a very busy consumer is not held in one task.
    """
    d = FT.with_us(df)
    has_amt = F.col("amount").isNotNull()
    d = keyed_prefix(
        d, "hashed_consumer_id", US, "payment_id",
        {"_n": F.when(has_amt, 1).otherwise(0), "_s": F.coalesce(F.col("amount"), F.lit(0))}, inclusive=False,
    )
    d = d.withColumn("prior_mean", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")))
    hit = has_amt & F.col("prior_mean").isNotNull() & (F.col("amount") > F.col("prior_mean") * (1 + pct / 100.0))
    return d.where(hit).select("payment_id", "hashed_consumer_id", "amount", "prior_mean")


def pattern_alerts(df: DataFrame, velocity: float = 10, age_hours: float = 24, merchant: float = 0.7) -> DataFrame:
    """Per payment, the pattern rules it fires: velocity, new account or a merchant with a high fraud record."""
    d = FT.prior_velocity(df, {"_c1h": MICROS_PER_HOUR})
    d = FT.expanding_fraud_rate(d, "merchant_name", "_mrate")
    d = d.withColumn("_age_h", C.account_age_hours(TS, FT.ACC))
    entries = F.array(
        F.struct(F.lit("velocity").alias("rule"), F.col("_c1h").cast("double").alias("observed"), F.lit(float(velocity)).alias("threshold"),
                 (F.col("hashed_consumer_id").isNotNull() & (F.col("_c1h") > velocity)).alias("_fire")),
        F.struct(F.lit("new_account").alias("rule"), F.col("_age_h").alias("observed"), F.lit(float(age_hours)).alias("threshold"),
                 (F.col("_age_h") < age_hours).alias("_fire")),
        F.struct(F.lit("merchant_risk").alias("rule"), F.col("_mrate").alias("observed"), F.lit(float(merchant)).alias("threshold"),
                 (F.col("_mrate") > merchant).alias("_fire")),
    )
    return d.select("payment_id", F.inline(entries)).where(F.coalesce(F.col("_fire"), F.lit(False))).drop("_fire")


TIERS = ("high", "medium", "low")


def tier_limits(settings: DataFrame) -> DataFrame:
    """Per risk tier, the single-payment and daily limits from the ``tier_<name>`` settings."""
    t = settings.where(F.col("section").startswith("tier_")).select(
        F.substring_index("section", "_", -1).alias("risk_tier"), "name", "value"
    )
    return t.groupBy("risk_tier").agg(
        F.max(F.when(F.col("name") == "single_limit", F.col("value"))).alias("single_limit"),
        F.max(F.when(F.col("name") == "daily_limit", F.col("value"))).alias("daily_limit"),
    )


def merchant_limits(df: DataFrame, merchants: DataFrame, settings: DataFrame) -> DataFrame:
    """Breaches of per-merchant single-payment and daily limits set by each merchant's risk tier.

    Payment names match registrations after trimming and lower-casing; the tier
    in force at a time is that of the latest matching registration at or before
    it; a registration without a tier has no limits. The registrations and tier limits are small reference tables
    (broadcast); daily totals are a partial aggregate per (merchant, date).
    """
    reg = merchants.select(
        F.lower(F.trim("merchant_name")).alias("_name"),
        F.col("merchant_name").alias("merchant"),
        "risk_tier",
        "onboarded_at",
    ).join(F.broadcast(tier_limits(settings)), "risk_tier", "left")
    reg = F.broadcast(reg)
    p = df.select("payment_id", TS, "amount", F.lower(F.trim("merchant_name")).alias("_name"))

    cand = p.join(reg, (p["_name"] == reg["_name"]) & (reg["onboarded_at"] <= p[TS])).drop(reg["_name"])
    pick = F.max_by(F.struct("merchant", "single_limit"), "onboarded_at")
    per_payment = cand.groupBy("payment_id", TS, "amount").agg(pick.alias("_t"))
    single = per_payment.where(F.col("amount") > F.col("_t.single_limit")).select(
        F.lit("single").alias("rule"),
        F.col("_t.merchant").alias("merchant"),
        F.to_date(TS).alias("payment_date"),
        F.col("payment_id"),
        F.col("amount").cast("bigint").alias("observed"),
        F.col("_t.single_limit").cast("bigint").alias("limit_value"),
    )

    day = p.where(F.col("_name").isNotNull()).groupBy("_name", F.to_date(TS).alias("payment_date")).agg(
        F.sum("amount").alias("_total")
    )
    dcand = day.join(reg, (day["_name"] == reg["_name"]) & (reg["onboarded_at"] <= F.col("payment_date").cast("timestamp_ntz")))
    dpick = F.max_by(F.struct("merchant", "daily_limit"), "onboarded_at")
    per_day = dcand.groupBy(day["_name"], "payment_date", "_total").agg(dpick.alias("_t"))
    daily = per_day.where(F.col("_total") > F.col("_t.daily_limit")).select(
        F.lit("daily").alias("rule"),
        F.col("_t.merchant").alias("merchant"),
        "payment_date",
        F.lit(None).cast("bigint").alias("payment_id"),
        F.col("_total").cast("bigint").alias("observed"),
        F.col("_t.daily_limit").cast("bigint").alias("limit_value"),
    )
    return single.unionByName(daily)


def amount_anomalies(df: DataFrame, z: float = 3.0) -> DataFrame:
    """Payments whose amount lies more than ``z`` sample standard deviations from the mean of all amounts."""
    st = df.agg(F.avg("amount").alias("_m"), F.stddev_samp("amount").alias("_sd"))
    d = df.crossJoin(F.broadcast(st))
    zc = (F.col("amount") - F.col("_m")) / F.col("_sd")
    d = d.where(F.col("_sd") > 0).withColumn("amount_zscore", zc)
    return d.where(F.abs("amount_zscore") > z).select("payment_id", "amount", "amount_zscore")


# ------------------------------------------------------------------ pluggable alert rules

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

AlertRule = Callable[[DataFrame], DataFrame]


def as_alerts(df: DataFrame, rule: str, severity: str, **cols: Column) -> DataFrame:
    """Shape rule output into the shared alert schema; absent fields are NULL."""
    out = []
    for f in ALERT_SCHEMA.fields:
        if f.name == "rule":
            c = F.lit(rule)
        elif f.name == "severity":
            c = F.lit(severity)
        else:
            c = cols.get(f.name, F.lit(None))
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


def default_alert_rules(settings: Mapping[str, Mapping[str, float]] | None = None) -> dict[str, AlertRule]:
    """The standard rule set, each a ``DataFrame -> alerts`` function over scored payments."""
    s = settings or {}
    alerting = s.get("alerting", {})
    high = s.get("high_risk", {})
    volume = s.get("volume", {})
    amount = s.get("amount", {})
    thr = alerting.get("alert_threshold", 0.8)
    crit_s = high.get("critical_score", 0.9)
    crit_a = high.get("critical_min_amount", 10_000)
    vol = volume.get("max_payments_per_window", 1000)
    single = amount.get("single_limit", 100_000)

    def high_risk(d):
        h = high_risk_alert(d, thr)
        return as_alerts(h, "high_risk", "high", payment_id=F.col("payment_id"), observed=F.col(SCORE), threshold=F.lit(thr))

    def critical(d):
        c = critical_alerts(d, crit_s, crit_a)
        return as_alerts(c, "critical", "critical", entity=F.col("hashed_consumer_id"), payment_id=F.col("payment_id"),
                         observed=F.col(SCORE), threshold=F.lit(crit_s))

    def hourly_volume(d):
        k = window_kpis(d).where(F.col("volume") > vol)
        return as_alerts(k, "volume", "medium", window_start=F.col("window_start"), observed=F.col("volume"), threshold=F.lit(vol))

    def single_amount(d):
        a = d.where(F.col("amount") > single)
        return as_alerts(a, "single_amount", "medium", entity=F.col("hashed_consumer_id"), payment_id=F.col("payment_id"),
                         observed=F.col("amount"), threshold=F.lit(single))

    return {"high_risk": high_risk, "critical": critical, "volume": hourly_volume, "single_amount": single_amount}


def evaluate_alerts(df: DataFrame, rules: Mapping[str, AlertRule]) -> DataFrame:
    """Run every rule over the batch and union their alerts into the shared schema."""
    parts = [rule(df) for rule in rules.values()]
    if not parts:
        return df.sparkSession.createDataFrame([], ALERT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
