"""Per-payment features: scalar bands, global-statistic features and time windows.

Every operator takes distinct payments (one row per ``payment_id``) and returns
one row per payment. Windows come in three scalable forms:

* trailing time ranges per consumer or IP use :func:`range_counts` (buckets
  of time per key, so a shared IP with a large share of rows is spread out);
* expanding rates per merchant or device use :func:`keyed_prefix` (day blocks
  per key);
* short row frames per consumer (previous payment, previous three payments)
  use a window partitioned by consumer, with NULL consumers spread out.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.columns import MICROS_PER_HOUR, flag, micros
from payrisk.functions.ordering import keyed_prefix, magnitude_slice, ordered_prefix, previous_rows, range_counts
from payrisk.functions.stats import safe_corr
from payrisk.operators.cleaning import impute_median, median_stats

TS = "adjusted_pmt_created_at"
ACC = "adjusted_acc_created_at"
US = "_us"
HOUR_US = MICROS_PER_HOUR
DAY_US = 24 * MICROS_PER_HOUR


def with_us(df: DataFrame) -> DataFrame:
    """Add ``_us``, payment time in microseconds, used by every time window."""
    return df if US in df.columns else df.withColumn(US, micros(TS))


# --------------------------------------------------------------------------- scalar features


def time_features(df: DataFrame) -> DataFrame:
    """Account age in hours, hour, day of month, date, weekend flag and the account-age band."""
    age = C.account_age_hours(TS, ACC)
    out = df.withColumns(
        {
            "account_age_hours": age,
            "payment_hour": F.hour(TS),
            "payment_day": F.dayofmonth(TS),
            "payment_date": F.to_date(TS),
            "is_weekend": C.is_weekend(F.col(TS)),
        }
    )
    return out.withColumn("account_age_risk", C.account_age_risk(F.col("account_age_hours")))


def identity_features(df: DataFrame) -> DataFrame:
    """Whether checkout email and phone equal the account's, and whether either differs."""
    out = df.withColumns(
        {
            "email_match": C.identity_match(F.col("hashed_buyer_email"), F.col("hashed_consumer_email")),
            "phone_match": C.identity_match(F.col("hashed_buyer_phone"), F.col("hashed_consumer_phone")),
        }
    )
    return out.withColumn("identity_mismatch", flag((F.col("email_match") == 0) | (F.col("phone_match") == 0)))


def risk_bands(df: DataFrame, age_stats: DataFrame | None = None) -> DataFrame:
    """Amount band and the consumer-age flag on the median-imputed age."""
    stats = age_stats if age_stats is not None else median_stats(df, ["consumer_age"])
    filled = impute_median(df.withColumn("_age", F.col("consumer_age")), ["_age"], stats.select(F.col("consumer_age").alias("_age")))
    return filled.withColumns(
        {"amount_risk": C.amount_risk(F.col("amount")), "consumer_age_risk": C.consumer_age_risk(F.col("_age"))}
    ).drop("_age")


def amount_standing(df: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Amount z-score against all payments and its percentile rank with ties averaged.

    ``among`` are the same payments before other features were added, if that is cheaper to read.

    ``amount_percentile = (b + (e + 1) / 2) / n`` with ``b`` the payments with a
    smaller amount and ``e`` those with an equal one. Everything comes from one
    table of counts per distinct amount: the ranks by :func:`ordered_prefix`,
    and the mean and sample deviation from exact integer sums over it, joined
    back on the amount.
    """
    per_value = (df if among is None else among).where(F.col("amount").isNotNull()).groupBy("amount").agg(F.count(F.lit(1)).alias("_e"))
    a = F.col("amount").cast("decimal(38,0)")
    e = F.col("_e").cast("decimal(38,0)")
    sums = per_value.agg(F.sum(e).alias("_n"), F.sum(a * e).alias("_s1"), F.sum(a * a * e).alias("_s2"))
    n, s1, s2 = F.col("_n"), F.col("_s1"), F.col("_s2")
    stats = sums.select(
        n.cast("bigint").alias("_n"),
        (s1.cast("double") / n.cast("double")).alias("_mean"),
        F.sqrt(F.when(n > 1, (n * s2 - s1 * s1).cast("double") / (n * (n - 1)).cast("double"))).alias("_std"),
    )
    below = ordered_prefix(per_value, [("amount", True)], {"_b": F.col("_e")}, inclusive=False, slices=magnitude_slice("amount"))
    ranks = below.crossJoin(F.broadcast(stats)).select(
        F.col("amount").alias("_amt"),
        ((F.col("_b") + (F.col("_e") + 1) / 2) / F.col("_n")).alias("amount_percentile"),
        F.when(F.col("_std") > 0, (F.col("amount") - F.col("_mean")) / F.col("_std")).alias("amount_zscore"),
    )
    return df.join(ranks, df["amount"] == ranks["_amt"], "left").drop("_amt")


def business_hours(
    df: DataFrame, start: int = 9, end: int = 17, zone: str = "Asia/Tokyo", source_zone: str = "Asia/Tokyo"
) -> DataFrame:
    """1 when the local time of day is in ``[start:00, end:00)``; the weekday does not matter.

    Payment times are written in ``source_zone``; another ``zone`` shifts them first.
    """
    ts = F.col(TS) if zone == source_zone else F.convert_timezone(F.lit(source_zone), F.lit(zone), F.col(TS))
    h = F.hour(ts)
    return df.withColumn("in_business_hours", flag((h >= start) & (h < end)))


def amount_vs_merchant_avg(df: DataFrame) -> DataFrame:
    """Merchant's mean amount and this payment's amount relative to it."""
    avg = df.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(F.avg("amount").alias("merchant_avg"))
    out = df.join(avg, "merchant_name", "left")
    ratio = F.when(F.col("merchant_avg") != 0, F.col("amount") / F.col("merchant_avg"))
    return out.withColumn("amount_ratio", ratio)


def weak_labels(df: DataFrame, pct: float = 0.85, strict: bool = False) -> DataFrame:
    """Heuristic labels for data without a trusted label.

    ``heuristic_score = 2 [amount > p95] + 3 [account age < 24 h and amount > p75]``;
    the label is 1 when the score reaches its own ``pct`` percentile (and, when
    ``strict``, is above 0).
    """
    q = df.agg(F.percentile("amount", F.array(F.lit(0.95), F.lit(0.75))).alias("_q")).select(
        F.col("_q")[0].alias("_p95"), F.col("_q")[1].alias("_p75")
    )
    age = C.account_age_hours(TS, ACC)
    scored = df.crossJoin(F.broadcast(q)).withColumn(
        "heuristic_score",
        (
            F.when(F.col("amount") > F.col("_p95"), 2).otherwise(0)
            + F.when((age < 24) & (F.col("amount") > F.col("_p75")), 3).otherwise(0)
        ).cast("int"),
    )
    cut = scored.agg(F.percentile("heuristic_score", F.lit(pct)).alias("_cut"))
    out = scored.crossJoin(F.broadcast(cut))
    cond = F.col("heuristic_score") >= F.col("_cut")
    if strict:
        cond = cond & (F.col("heuristic_score") > 0)
    return out.withColumn("weak_label", flag(cond)).drop("_p95", "_p75", "_cut")


# --------------------------------------------------------------------------- time windows


def prior_velocity(df: DataFrame, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Counts of the consumer's other payments in ``[t - w, t)``: ``tx_count_1H`` and ``tx_count_24H``.

    Same-instant payments are not counted; a payment exactly ``w`` earlier is.
    NULL consumers get 0.
    """
    widths = widths or {"tx_count_1H": HOUR_US, "tx_count_24H": DAY_US}
    return range_counts(with_us(df), "hashed_consumer_id", US, widths, closed="left", null_value=0)


def shifted_velocity(df: DataFrame, widths: Mapping[str, int] | None = None) -> DataFrame:
    """Legacy velocity counts that include the current payment (kept for comparison with older models).

    With the consumer's payments ordered by (time, id), ``m`` counts those at or
    before this one whose time is after ``t - w``; the value is ``m - 1`` when the
    consumer's first payment is among them, else ``m``. NULL consumers get 0.
    ``m`` is the bucketed count of payments in ``(t - w, t)`` plus this
    payment's rank among same-instant ones; the first payment time is a
    per-consumer aggregate, so no task holds a whole consumer.
    """
    widths = widths or {"tx_count_1H": HOUR_US, "tx_count_24H": DAY_US}
    d = with_us(df)
    key = F.col("hashed_consumer_id")
    d = range_counts(d, key, US, {f"_o_{n}": w for n, w in widths.items()}, closed="open", null_value=0)
    same = Window.partitionBy("hashed_consumer_id", US, F.when(key.isNull(), F.col("payment_id"))).orderBy("payment_id")
    d = d.withColumn("_same", F.row_number().over(same))
    first = d.where(key.isNotNull()).groupBy("hashed_consumer_id").agg(F.min(US).alias("_first"))
    d = d.join(first, "hashed_consumer_id", "left")
    cols = {}
    for name, w in widths.items():
        m = F.col(f"_o_{name}") + F.col("_same")
        v = m - F.when(F.col("_first") > F.col(US) - F.lit(w), 1).otherwise(0)
        cols[name] = F.when(key.isNull(), F.lit(0)).otherwise(v).cast("bigint")
    return d.withColumns(cols).drop("_same", "_first", *[f"_o_{n}" for n in widths])


def trailing_row_mean(df: DataFrame, n: int = 3, means: tuple[float, float] | None = None) -> DataFrame:
    """Mean amount and mean account age of the consumer's up to ``n`` previous payments.

    When there are none (first payment, all NULL, NULL consumer) the value falls
    back to the mean over all payments, or to the given ``means``. The previous payments come from
    :func:`previous_rows`, which works per (consumer, day) block.
    """
    d = with_us(df).withColumn("_age_h", C.account_age_hours(TS, ACC))
    if means is None:
        overall = d.agg(F.avg("amount").alias("_m_amt"), F.avg("_age_h").alias("_m_age"))
    else:
        overall = df.sparkSession.createDataFrame([means], "_m_amt double, _m_age double")
    d = previous_rows(d, "hashed_consumer_id", US, "payment_id", ["amount", "_age_h"], n)

    def mean_of(field: str) -> Column:
        vals = F.filter(F.transform("_prev", lambda x: x[field].cast("double")), lambda v: v.isNotNull())
        total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
        return F.when(F.size(vals) > 0, total / F.size(vals))

    d = d.withColumns({"_r_amt": mean_of("amount"), "_r_age": mean_of("_age_h")})
    d = d.crossJoin(F.broadcast(overall))
    return d.withColumns(
        {
            "amount_rolling_mean": F.coalesce("_r_amt", "_m_amt"),
            "account_age_hours_rolling_mean": F.coalesce("_r_age", "_m_age"),
        }
    ).drop("_age_h", "_m_amt", "_m_age", "_r_amt", "_r_age", "_prev")


def trailing_time_mean(df: DataFrame, width_us: int = DAY_US) -> DataFrame:
    """Mean of the previous-payment amounts over the consumer's payments in ``[t - w, t)``.

    The previous payment comes from :func:`previous_rows` and the range mean
    from the bucketed :func:`range_counts`, so no task holds a whole consumer.
    """
    d = with_us(df)
    d = previous_rows(d, "hashed_consumer_id", US, "payment_id", ["amount"], 1)
    d = d.withColumn("_lag_amt", F.when(F.size("_prev") > 0, F.col("_prev")[0]["amount"])).drop("_prev")
    d = range_counts(d, "hashed_consumer_id", US, {}, closed="left", sums={"_lm": ("_lag_amt", width_us)})
    m = F.when(F.col("_lm_n") > 0, F.col("_lm_sum") / F.col("_lm_n"))
    return d.withColumn("amount_mean_24h", m).drop("_lag_amt", "_lm_sum", "_lm_n")


def consumer_sequence(df: DataFrame) -> DataFrame:
    """Position in the consumer's history and seconds since the consumer's previous payment.

    Both come from per-(consumer, day) blocks: the position is a running count
    (:func:`keyed_prefix`), and the previous time of a block's first payment is
    the latest time of the consumer's earlier blocks, read from a small
    per-block summary. No task holds a whole busy consumer.
    """
    d = with_us(df)
    d = keyed_prefix(d, "hashed_consumer_id", US, "payment_id", {"_seq": F.lit(1)}, inclusive=False)
    key = F.col("hashed_consumer_id")
    blk = F.floor(F.col(US) / F.lit(DAY_US)).cast("bigint")
    d = d.withColumn("_blk", blk)
    last = d.where(key.isNotNull()).groupBy("hashed_consumer_id", "_blk").agg(F.max(US).alias("_last"))
    w_prev = Window.partitionBy("hashed_consumer_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("hashed_consumer_id", "_blk", F.max("_last").over(w_prev).alias("_carry"))
    d = d.join(carry, ["hashed_consumer_id", "_blk"], "left")
    w_in = Window.partitionBy("hashed_consumer_id", "_blk", F.when(key.isNull(), F.col("payment_id"))).orderBy(US, "payment_id")
    prev = F.coalesce(F.lag(US).over(w_in), F.col("_carry"))
    return d.withColumns(
        {
            "payment_seq": F.when(key.isNotNull(), F.col("_seq")).cast("bigint"),
            "seconds_since_previous": F.when(key.isNotNull(), (F.col(US) - prev).cast("double") / F.lit(1_000_000.0)),
        }
    ).drop("_seq", "_blk", "_carry")


def expanding_zscore(df: DataFrame) -> DataFrame:
    """Amount z-score against the consumer's own history up to and including this payment.

    An undefined or zero deviation is taken as 1, so a first payment gets 0.
    The count, sum and sum of squares of the amounts run per (consumer, day)
    block (:func:`keyed_prefix`) as exact integers, so the deviation has no
    rounding drift and no task holds a whole busy consumer.
    """
    d = with_us(df)
    a = F.col("amount").cast("decimal(38,0)")
    has = F.col("amount").isNotNull()
    d = keyed_prefix(
        d, "hashed_consumer_id", US, "payment_id",
        {"_n": F.when(has, F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)"),
         "_s1": F.when(has, a).otherwise(F.lit(0).cast("decimal(38,0)")),
         "_s2": F.when(has, a * a).otherwise(F.lit(0).cast("decimal(38,0)"))},
        inclusive=True,
    )
    n, s1, s2 = F.col("_n"), F.col("_s1"), F.col("_s2")
    mean = s1.cast("double") / n.cast("double")
    # sample variance (n S2 - S1^2) / (n (n - 1)), exact up to the final division
    var = F.when(n > 1, (n * s2 - s1 * s1).cast("double") / (n * (n - 1)).cast("double"))
    sd = F.sqrt(var)
    dev = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    z = F.when(F.col("hashed_consumer_id").isNotNull() & has, (F.col("amount") - mean) / dev)
    return d.withColumn("amount_zscore_consumer", z).drop("_n", "_s1", "_s2")


def group_fraud_rate(df: DataFrame, key: str = "merchant_name", out: str = "merchant_fraud_rate") -> DataFrame:
    """The key's overall fraud rate on each row; it uses every label, so it is for reports only."""
    rates = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(C.label()).alias(out))
    return df.join(rates, key, "left")


def expanding_fraud_rate(
    df: DataFrame, key: Column | str = "merchant_name", out: str = "merchant_prior_fraud_rate"
) -> DataFrame:
    """The key's fraud rate over its strictly earlier payments in (time, id) order.

    NULL for the key's first payment and for NULL keys. Adding later payments
    never changes a value, so it is usable as a model input. A few device kinds
    and merchants hold most payments, so the blocks are hours.
    """
    d = with_us(df)
    d = keyed_prefix(d, key, US, "payment_id", {"_n": F.lit(1), "_s": C.label()}, inclusive=False, block_us=HOUR_US)
    return d.withColumn(out, F.when(F.col("_n") > 0, F.col("_s") / F.col("_n"))).drop("_n", "_s")


def device_risk(df: DataFrame) -> DataFrame:
    """Fraud rate of earlier payments from the same device kind (NULL device read as 'Unknown')."""
    return expanding_fraud_rate(df, F.coalesce(F.col("device"), F.lit("Unknown")), "device_risk")


def entity_velocity(df: DataFrame, limit: int = 3, width_us: int = HOUR_US) -> DataFrame:
    """Payments in ``(t - 1 h, t]`` by the same consumer and by the same IP, flagged above ``limit``.

    Counts include this payment and same-instant ones; NULL keys give NULL.
    """
    d = with_us(df)
    d = range_counts(d, "hashed_consumer_id", US, {"consumer_count_1h": width_us}, closed="right", null_value=None)
    d = range_counts(d, "hashed_ip", US, {"ip_count_1h": width_us}, closed="right", null_value=None)
    over = flag((F.col("consumer_count_1h") > limit) | (F.col("ip_count_1h") > limit))
    return d.withColumn("over_limit", over)


def features_as_of(df: DataFrame, as_of: str = "2025-03-15 00:00:00") -> DataFrame:
    """Point-in-time consumer features from payments strictly before ``as_of``.

    One row per consumer: account age at ``as_of`` (from the creation time of the
    latest payment), payments in the hour and the day before, and the time of
    the latest payment.
    """
    t = C.ntz(as_of)
    d = with_us(df).where((F.col(TS) < t) & F.col("hashed_consumer_id").isNotNull())
    t_us = micros(t)
    latest = F.max_by(F.struct(F.col(TS).alias("ts"), F.col(ACC).alias("acc")), F.struct(F.col(US), F.col("payment_id")))
    g = d.groupBy("hashed_consumer_id").agg(
        latest.alias("_l"),
        F.count_if(F.col(US) >= t_us - F.lit(HOUR_US)).alias("count_1h"),
        F.count_if(F.col(US) >= t_us - F.lit(DAY_US)).alias("count_24h"),
    )
    return g.select(
        "hashed_consumer_id",
        ((t_us - micros(F.col("_l.acc"))).cast("double") / F.lit(float(HOUR_US))).alias("account_age_hours"),
        F.col("count_1h").cast("bigint"),
        F.col("count_24h").cast("bigint"),
        F.col("_l.ts").alias("last_payment_at"),
    )


def hourly_counts(df: DataFrame, width_us: int = HOUR_US) -> DataFrame:
    """Payments per clock hour from the first payment's hour to the last one's, empty hours as 0.

    The spine of hours is generated from the time span (not the row count),
    and the counts are a partial aggregate joined onto it.
    """
    d = with_us(df)
    hour = C.floor_micros(US, width_us)
    counts = d.groupBy(hour.alias("_h")).agg(F.count(F.lit(1)).alias("payments"))
    span = d.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.lit(width_us).cast("bigint"))).alias("_h"))
    out = spine.join(counts, "_h", "left").select(
        "_h", F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments")
    )
    return out


def rolling_trend(df: DataFrame, width: int = 6) -> DataFrame:
    """Hourly volume with a trailing mean over this hour and the ``width - 1`` before it.

    The window runs over the hourly series, whose length is bounded by the
    time span rather than by the number of payments.
    """
    h = hourly_counts(df)
    w = Window.orderBy("_h").rowsBetween(-(width - 1), 0)
    return h.select(
        C.from_micros("_h").alias("hour_start"), "payments", F.avg("payments").over(w).alias("trend")
    )


#: The weights of the rule score's parts in its three published forms.
RISK_WEIGHTS = {
    "report": {"age_risk": 0.3, "velocity_risk": 0.25, "amount_risk": 0.25, "identity_risk": 0.2},
    "technical": {"velocity_risk": 0.3, "amount_risk": 0.25, "identity_risk": 0.25, "off_hours_risk": 0.2},
    "configured": {"velocity_risk": 0.3, "amount_risk": 0.25, "age_risk": 0.15, "merchant_risk": 0.15, "pattern_risk": 0.15},
}


def _risk_parts(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The payments with what the named parts need, and each part as a number from 0 to 1."""
    from payrisk.operators.rules import prior_fraud_link

    d, names = with_us(df), set(names)
    if "velocity_risk" in names:
        d = prior_velocity(d, {"_c1h": HOUR_US})
    if "identity_risk" in names:
        d = identity_features(d)
    if "off_hours_risk" in names:
        d = business_hours(d)
    if "merchant_risk" in names:
        d = expanding_fraud_rate(d, "merchant_name", "_merchant_rate")
    if "pattern_risk" in names:
        d = prior_fraud_link(d)
    parts = {
        "age_risk": lambda: C.account_age_risk(C.account_age_hours(TS, ACC)),
        "velocity_risk": lambda: F.least(F.col("_c1h") / F.lit(3.0), F.lit(1.0)),
        "amount_risk": lambda: C.amount_risk(F.col("amount")),
        "identity_risk": lambda: F.col("identity_mismatch").cast("double"),
        "off_hours_risk": lambda: 1.0 - F.col("in_business_hours"),
        "merchant_risk": lambda: F.coalesce("_merchant_rate", F.lit(0.0)),
        "pattern_risk": lambda: F.col("ip_prior_fraud").cast("double"),
    }
    return d, {name: parts[name]() for name in names}


def weighted_risk_score(
    df: DataFrame,
    weights: Mapping[str, float] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Weighted rule score of each payment, flagged at ``threshold``.

    Parts: age 1 under 1 h / 0.5 under 24 h; velocity ``least(c / 3, 1)``
    with ``c`` the consumer's other payments in the previous hour; amount 1
    above 10,000 / 0.5 above 5,000; identity 1 when email or phone do not
    match; off hours 1 outside business hours; merchant its earlier fraud
    rate; pattern 1 after a fraud from the same IP. ``weights`` are one of
    :data:`RISK_WEIGHTS` (default: ``report``) or any others by part.
    """
    weights = dict(weights or RISK_WEIGHTS["report"])
    d, parts = _risk_parts(df, weights)
    d = d.withColumn("risk_score", reduce(Column.__add__, [parts[name] * F.lit(float(w)) for name, w in weights.items()]))
    return d.withColumn("flagged", flag(F.col("risk_score") >= threshold)).drop("_c1h", "_merchant_rate")


def risk_scores(df: DataFrame, weightings: Mapping[str, Mapping[str, float]] = RISK_WEIGHTS) -> DataFrame:
    """``(weighting, payment_id, fraud_flag, risk_score)``: each payment's score, to 9 decimals, under each weighting."""
    d, parts = _risk_parts(df, {name for weights in weightings.values() for name in weights})
    scores = [
        F.struct(F.lit(k).alias("weighting"), F.round(reduce(Column.__add__, [parts[n] * F.lit(float(w)) for n, w in weights.items()]), 9).alias("risk_score"))
        for k, weights in weightings.items()
    ]
    return d.select("payment_id", C.label().alias("fraud_flag"), F.inline(F.array(*scores)))


# --------------------------------------------------------------------------- model inputs

NUMERIC_FEATURES = [
    "account_age_hours",
    "payment_hour",
    "payment_day",
    "is_weekend",
    "tx_count_1H",
    "tx_count_24H",
    "amount_zscore",
    "amount_percentile",
    "amount_rolling_mean",
    "account_age_hours_rolling_mean",
    "email_match",
    "phone_match",
    "account_age_risk",
    "amount_risk",
    "consumer_phone_age",
    "merchant_account_age",
    "ltv",
    "consumer_age",
    "consumer_age_risk",
]
CATEGORICAL_FEATURES = ["device", "version", "merchant_name", "consumer_gender"]


@dataclass
class FeatureStats:
    """What the features take from all training payments: fitted once and saved with a model.

    ``amount_cuts`` are up to 1,000 rising amounts and ``amount_ranks`` the shares of
    training payments up to each of them.
    """

    amount_mean: float | None = None
    amount_std: float | None = None
    account_age_mean: float | None = None
    consumer_age_median: float | None = None
    amount_cuts: list[float] = field(default_factory=list)
    amount_ranks: list[float] = field(default_factory=list)


def fit_feature_stats(train: DataFrame, cuts: int = 1000) -> FeatureStats:
    """Fit the feature statistics on distinct training payments; a few numbers reach the Spark driver."""
    shares = ", ".join(f"{i / cuts}D" for i in range(1, cuts))
    row = train.agg(
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"),
        F.avg(C.account_age_hours(TS, ACC)).alias("age"),
        F.expr(f"percentile_approx(amount, array({shares}), {10 * cuts})").alias("cuts"),
    ).first()
    ranks = {float(v): i / cuts for i, v in enumerate(row["cuts"] or [], 1)}
    number = lambda v: None if v is None else float(v)
    median = median_stats(train, ["consumer_age"]).first()[0]
    return FeatureStats(number(row["mean"]), number(row["std"]), number(row["age"]), median, list(ranks), list(ranks.values()))


def fitted_amount_standing(df: DataFrame, stats: FeatureStats) -> DataFrame:
    """Amount z-score and percentile rank against the training payments."""
    amount = F.col("amount").cast("double")
    rank = F.lit(0.0)
    if stats.amount_cuts:
        splits = [float("-inf"), *stats.amount_cuts, float("inf")]
        df = df.withColumn("_amt", F.coalesce(amount, F.lit(0.0)))
        df = Bucketizer(splits=splits, inputCol="_amt", outputCol="_cut").transform(df)
        rank = F.get(F.expr(f"array(0D, {', '.join(f'{r}D' for r in stats.amount_ranks)})"), F.col("_cut").cast("int"))
    z = (amount - F.lit(stats.amount_mean)) / F.lit(stats.amount_std) if stats.amount_std else F.lit(None).cast("double")
    return df.withColumns({"amount_zscore": z, "amount_percentile": F.when(amount.isNotNull(), rank)}).drop("_amt", "_cut")


def feature_table(df: DataFrame, stats: FeatureStats | None = None) -> DataFrame:
    """Every engineered feature on distinct payments, before imputation and casting.

    Backward-looking windows see the whole history given, so scoring later
    payments on this table uses their real past. With ``stats`` everything that is
    measured against all payments comes from the training payments instead, so
    a payment's features do not depend on which others are scored with it.
    """
    d = with_us(df)
    d = time_features(d)
    d = identity_features(d)
    # What is measured over all payments reads ``df``, not the windows' results, which would be computed again.
    d = trailing_row_mean(d, means=stats and (stats.amount_mean, stats.account_age_mean))
    d = prior_velocity(d)
    if stats is None:
        return amount_standing(risk_bands(d, median_stats(df, ["consumer_age"])), df)
    ages = df.sparkSession.createDataFrame([(stats.consumer_age_median,)], "consumer_age double")
    return fitted_amount_standing(risk_bands(d, ages), stats)


def model_inputs(features: DataFrame, keep: Sequence[str] = ("payment_id", "adjusted_pmt_created_at", "amount", "hashed_consumer_id", "fraud_flag")) -> DataFrame:
    """The 23 model inputs: 19 numbers (as doubles) and 4 categories (NULL as 'Unknown').

    Missing numbers stay NULL here; the model pipeline imputes them with
    medians fitted on training rows.
    """
    nums = [C.clean_double(F.col(c)).alias(c) for c in NUMERIC_FEATURES]
    cats = [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in CATEGORICAL_FEATURES]
    extra = [F.col(c) for c in keep if c not in NUMERIC_FEATURES + CATEGORICAL_FEATURES]
    return features.select(*extra, *nums, *cats, C.label().alias("label"))


def feature_correlations(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` numeric model inputs most positively correlated with the label.

    All 19 correlations come from one aggregate pass; the 19-row result is
    ranked by correlation descending, then feature name.
    """
    feats = feature_table(df)
    feats = impute_median(feats, ["consumer_phone_age", "merchant_account_age", "ltv", "consumer_age"])
    lab = C.label()
    corr = feats.agg(*[safe_corr(F.col(c), lab).alias(c) for c in NUMERIC_FEATURES])
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation")) for c in NUMERIC_FEATURES])
    long = corr.select(F.inline(entries)).where(F.col("correlation").isNotNull())
    w = Window.orderBy(F.col("correlation").desc(), F.col("feature").asc())
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "correlation").where(
        F.col("rank") <= k
    )

