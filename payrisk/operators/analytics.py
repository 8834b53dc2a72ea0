"""Pattern analytics: merchant, temporal and statistical profiles of payments.

Each operator is one or two aggregates over distinct payments; Spark plans
them with partial (map-side) aggregation, so only per-group buffers shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.columns import flag, safe_div
from payrisk.functions.stats import describe_aggs, safe_corr, split_quartiles
from payrisk.operators import features as FT
from payrisk.operators.cleaning import impute_median

TS = FT.TS


def dataset_summary(df: DataFrame) -> DataFrame:
    """Payments, frauds and the fraud rate in percent."""
    g = df.agg(F.count(F.lit(1)).alias("total_payments"), F.sum(C.label()).cast("bigint").alias("fraud_payments"))
    return g.select(
        "total_payments",
        F.coalesce("fraud_payments", F.lit(0)).cast("bigint").alias("fraud_payments"),
        safe_div(F.col("fraud_payments") * 100.0, F.col("total_payments")).alias("fraud_rate_pct"),
    )


def daily_fraud_counts(df: DataFrame) -> DataFrame:
    """Frauds per calendar date of payment time, for dates with any."""
    g = df.groupBy(F.to_date(TS).alias("payment_date")).agg(F.sum(C.label()).cast("bigint").alias("frauds"))
    return g.where(F.col("frauds") > 0)


def class_balance(df: DataFrame, cutoff: str = "2025-03-15 00:00:00") -> DataFrame:
    """Rows per label on each side of a time cutoff (train before it, test at or after)."""
    split = F.when(F.col(TS) < C.ntz(cutoff), F.lit("train")).otherwise(F.lit("test"))
    return df.groupBy(split.alias("split"), C.label().alias("label")).agg(F.count(F.lit(1)).alias("payments"))


def merchant_profile(df: DataFrame) -> DataFrame:
    """Per merchant: volume, fraud rate, amounts, new-account and high-risk shares,
    payments per consumer, and the high-velocity and repeat-customer shares.

    ``high_velocity_rate`` uses the consumer's earlier payments in the previous
    hour (``tx_count_1H > 2``); ``high_risk_rate`` is the share of payments from
    accounts younger than one hour.
    """
    d = FT.prior_velocity(df, {"_c1h": FT.HOUR_US}).where(F.col("merchant_name").isNotNull())
    age = C.account_age_hours(TS, FT.ACC)
    g = d.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.avg(C.label()).alias("_fr"),
        F.avg("amount").alias("avg_transaction"),
        F.sum("amount").cast("bigint").alias("total_volume"),
        F.avg(flag(F.col("merchant_account_age") == 0)).alias("new_account_rate"),
        F.avg(flag(age < 1)).alias("high_risk_rate"),
        F.count("hashed_consumer_id").alias("_with_consumer"),
        F.count_distinct("hashed_consumer_id").alias("_consumers"),
        F.avg(flag(F.col("_c1h") > 2)).alias("high_velocity_rate"),
        F.avg(flag(F.col("merchant_account_age") > 30)).alias("repeat_customer_rate"),
    )
    return g.select(
        "merchant_name",
        "total_transactions",
        (F.col("_fr") * 100.0).alias("fraud_rate"),
        "avg_transaction",
        "total_volume",
        "new_account_rate",
        "high_risk_rate",
        safe_div(F.col("_with_consumer").cast("double"), F.col("_consumers")).alias("avg_tx_per_user"),
        "high_velocity_rate",
        "repeat_customer_rate",
    )


def merchant_peak_hours(df: DataFrame, k: int = 3) -> DataFrame:
    """Per merchant, the ``k`` hours of day with the highest fraud rate (ties to the earlier hour)."""
    g = (
        df.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name", F.hour(TS).alias("payment_hour"))
        .agg(F.avg(C.label()).alias("fraud_rate"))
    )
    w = Window.partitionBy("merchant_name").orderBy(F.col("fraud_rate").desc(), F.col("payment_hour").asc())
    r = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return r.select("merchant_name", "rank", "payment_hour", "fraud_rate")


def merchant_weekend_ratio(df: DataFrame) -> DataFrame:
    """Per merchant: weekend fraud rate over weekday fraud rate."""
    wk = C.is_weekend(F.col(TS)) == 1
    g = df.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        F.avg(F.when(wk, C.label())).alias("weekend_rate"), F.avg(F.when(~wk, C.label())).alias("weekday_rate")
    )
    return g.withColumn("weekend_ratio", safe_div(F.col("weekend_rate"), F.col("weekday_rate")))


def merchant_age_distribution(df: DataFrame) -> DataFrame:
    """Per merchant: count, mean, sample std, min, quartiles and max of consumer age."""
    g = df.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(*describe_aggs(C.clean_double("consumer_age")))
    return split_quartiles(g)


def merchant_gender_share(df: DataFrame) -> DataFrame:
    """Per merchant and recorded gender: payments and their share of the merchant's gendered payments."""
    g = (
        df.where(F.col("merchant_name").isNotNull() & F.col("consumer_gender").isNotNull())
        .groupBy("merchant_name", "consumer_gender")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    tot = F.sum("payments").over(Window.partitionBy("merchant_name"))
    return g.withColumn("share", F.col("payments") / tot)


def _patterns(df: DataFrame, bucket, name: str) -> DataFrame:
    g = df.groupBy(bucket.alias(name)).agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(C.label()).alias("fraud_rate"),
        F.sum(C.label()).cast("bigint").alias("frauds"),
        F.avg("amount").alias("amount_mean"),
        F.sum("amount").cast("bigint").alias("amount_sum"),
    )
    return g.select(
        name,
        "payments",
        F.bround("fraud_rate", 4).alias("fraud_rate"),
        "frauds",
        F.bround("amount_mean", 4).alias("amount_mean"),
        "amount_sum",
    )


def hourly_patterns(df: DataFrame) -> DataFrame:
    """Per hour of day: payments, fraud rate, frauds, amount mean and sum (4 decimals, half to even)."""
    return _patterns(df, F.hour(TS), "payment_hour")


def daily_patterns(df: DataFrame) -> DataFrame:
    """Per day of month: payments, fraud rate, frauds, amount mean and sum (4 decimals, half to even)."""
    return _patterns(df, F.dayofmonth(TS), "payment_day")


def time_risk(df: DataFrame) -> DataFrame:
    """Fraud rate by hour of day, by day of month and by weekend flag, as one long table.

    One pass with grouping sets; ``grouping_id`` tells the dimensions apart.
    """
    d = df.select(
        F.hour(TS).alias("h"), F.dayofmonth(TS).alias("d"), C.is_weekend(F.col(TS)).alias("w"), C.label().alias("y")
    )
    g = d.groupingSets([["h"], ["d"], ["w"]], "h", "d", "w").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("payments"), F.avg("y").alias("fraud_rate")
    )
    dim = F.when(F.col("gid") == 3, "hour").when(F.col("gid") == 5, "day").otherwise("weekend")
    bucket = F.when(F.col("gid") == 3, F.col("h")).when(F.col("gid") == 5, F.col("d")).otherwise(F.col("w"))
    return g.select(dim.alias("dimension"), bucket.cast("int").alias("bucket"), "payments", "fraud_rate")


def velocity_risk(df: DataFrame, limit: int = 2) -> DataFrame:
    """Fraud rate after a burst (more than ``limit`` earlier payments in the hour) against the rest."""
    d = FT.prior_velocity(df, {"_c": FT.HOUR_US})
    hi = F.col("_c") > limit
    g = d.agg(F.avg(F.when(hi, C.label())).alias("h"), F.avg(F.when(~hi, C.label())).alias("n"))
    return g.select(
        F.col("h").alias("high_velocity_fraud_rate"),
        F.col("n").alias("normal_velocity_fraud_rate"),
        safe_div(F.col("h"), F.col("n")).alias("velocity_risk_ratio"),
    )


def amount_by_label(df: DataFrame) -> DataFrame:
    """Distribution summary of amounts for each label."""
    g = df.groupBy(C.label().alias("label")).agg(*describe_aggs("amount"))
    return split_quartiles(g)


def amount_percentiles(df: DataFrame, ps: Sequence[int] = (25, 50, 75, 90, 95, 99)) -> DataFrame:
    """Exact interpolated amount percentiles (position ``q (n - 1)`` between sorted values)."""
    q = df.agg(F.percentile("amount", F.array(*[F.lit(p / 100.0) for p in ps])).alias("q"))
    entries = F.array(*[F.struct(F.lit(p).alias("percentile"), F.col("q")[i].alias("amount")) for i, p in enumerate(ps)])
    return q.select(F.inline(entries))


def approx_amount_percentiles(
    df: DataFrame, ps: Sequence[int] = (25, 50, 75, 90, 95, 99), rank_error: float = 0.01
) -> DataFrame:
    """Amount percentiles within a relative rank error, from a mergeable quantile sketch.

    ``percentile_approx`` returns actual amounts; its accuracy parameter is the
    inverse of the rank error, so one bounded sketch per partition is merged.
    """
    acc = max(1, int(round(1.0 / rank_error)))
    q = df.agg(F.percentile_approx("amount", [p / 100.0 for p in ps], acc).alias("q"))
    entries = F.array(*[F.struct(F.lit(p).alias("percentile"), F.col("q")[i].alias("amount")) for i, p in enumerate(ps)])
    return q.select(F.inline(entries))


def _bands(df: DataFrame) -> DataFrame:
    d = FT.risk_bands(df)
    return d.withColumn("account_age_risk", C.account_age_risk(C.account_age_hours(TS, FT.ACC)))


RISK_FACTORS = ("account_age_risk", "amount_risk", "consumer_age_risk")


def risk_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of each rule-based risk band with the label."""
    d = _bands(df)
    g = d.agg(*[safe_corr(F.col(f), C.label()).alias(f) for f in RISK_FACTORS])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("correlation")) for f in RISK_FACTORS])
    return g.select(F.inline(entries))


def risk_factor_rates(df: DataFrame) -> DataFrame:
    """Fraud rate for each value of each rule-based risk band."""
    d = _bands(df).select(C.label().alias("y"), *RISK_FACTORS)
    long = d.unpivot("y", list(RISK_FACTORS), "feature", "value")
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("payments"), F.avg("y").alias("fraud_rate"))


def tenure_fraud_rates(df: DataFrame, hours: float = 24) -> DataFrame:
    """Fraud rate of accounts younger than ``hours`` against older ones (NULL ages in neither)."""
    age = C.account_age_hours(TS, FT.ACC)
    g = df.agg(
        F.count_if(age < hours).alias("np"),
        F.avg(F.when(age < hours, C.label())).alias("nr"),
        F.count_if(age >= hours).alias("ep"),
        F.avg(F.when(age >= hours, C.label())).alias("er"),
    )
    entries = F.array(
        F.struct(F.lit("new").alias("tenure"), F.col("np").cast("bigint").alias("payments"), F.col("nr").alias("fraud_rate")),
        F.struct(F.lit("established").alias("tenure"), F.col("ep").cast("bigint").alias("payments"), F.col("er").alias("fraud_rate")),
    )
    return g.select(F.inline(entries))


def age_quantile_risk(df: DataFrame, q: int = 5) -> DataFrame:
    """Fraud rate per consumer-age quantile bin (median-imputed ages; repeated edges merged).

    Bin ``i`` covers ``(edge_i, edge_i+1]``, the first bin also holding the
    minimum. The at most ``q + 1`` edges form a one-row table joined as a
    broadcast.
    """
    d = impute_median(df.select("consumer_age", C.label().alias("y")), ["consumer_age"])
    probs = [i / q for i in range(q + 1)]
    edges = d.agg(F.array_distinct(F.percentile("consumer_age", F.array(*[F.lit(p) for p in probs]))).alias("e"))
    x = d.crossJoin(F.broadcast(edges))
    nb = F.size("e") - 1
    # number of inner edges strictly below the age gives the right-closed bin
    below = F.aggregate(
        F.slice("e", 2, 1_000_000), F.lit(0), lambda acc, e: acc + F.when(F.col("consumer_age") > e, 1).otherwise(0)
    )
    b = F.least(below, F.greatest(nb - 1, F.lit(0)))
    x = x.withColumn("bin", b.cast("int"))
    g = x.groupBy("bin").agg(
        F.first(F.try_element_at("e", F.col("bin") + 1)).alias("lo"),
        F.first(F.try_element_at("e", F.col("bin") + 2)).alias("hi"),
        F.count(F.lit(1)).alias("payments"),
        F.avg("y").alias("fraud_rate"),
    )
    return g.select("bin", F.col("lo").cast("double"), F.col("hi").cast("double"), "payments", "fraud_rate")


def entity_activity(df: DataFrame, keys: Sequence[tuple[str, str]] = (("ip", "hashed_ip"), ("consumer", "hashed_consumer_id"))) -> DataFrame:
    """Distribution of payments per IP and per consumer (NULL keys left out)."""
    parts = []
    for entity, key in keys:
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        g = split_quartiles(per_key.agg(*describe_aggs("n")))
        parts.append(g.select(F.lit(entity).alias("entity"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_volume(df: DataFrame) -> DataFrame:
    """Distribution of payments per clock hour over the whole span, empty hours as 0."""
    h = FT.hourly_counts(df)
    g = split_quartiles(h.agg(*describe_aggs("payments", count_name="hours")))
    return g


def amount_statistics(df: DataFrame) -> DataFrame:
    """Exact distribution summary of amounts."""
    return split_quartiles(df.agg(*describe_aggs("amount")))


def incident_comparison(df: DataFrame, day: str = "2025-03-11") -> DataFrame:
    """Volume, mean amount and payments per IP before, on and after an incident day."""
    dt = F.to_date(TS)
    d0 = F.lit(day).cast("date")
    period = F.when(dt < d0, "before").when(dt == d0, "during").otherwise("after")
    g = df.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("payments"), F.avg("amount").alias("avg_amount"), F.count_distinct("hashed_ip").alias("_ips")
    )
    return g.select("period", "payments", "avg_amount", safe_div(F.col("payments").cast("double"), F.col("_ips")).alias("payments_per_ip"))


def approx_distinct_consumers(df: DataFrame, log_size: int = 14) -> DataFrame:
    """Per merchant: exact payments and theta-sketch estimates of distinct consumers and IPs.

    A sketch keeps up to ``2 ** log_size`` hashes: counts below that are exact,
    larger ones have a relative standard deviation of ``2 ** (-log_size / 2)``.
    """
    distinct = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(c, log_size)).cast("bigint")
    return df.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("payments"), distinct("hashed_consumer_id").alias("consumers"), distinct("hashed_ip").alias("ips")
    )

def shared_ip_consumers(df: DataFrame, k: int = 20) -> DataFrame:
    """IPs used by the most distinct consumers, with payments and frauds; the top ``k``.

    Distinct consumers per IP are counted by de-duplicating (IP, consumer)
    pairs first - a partial aggregate - so a shared IP with a large share of
    rows never collects its consumers in one buffer. The top ``k`` is a
    bounded sort.
    """
    d = df.where(F.col("hashed_ip").isNotNull())
    pairs = d.groupBy("hashed_ip", "hashed_consumer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(C.label()).alias("f")
    )
    g = pairs.groupBy("hashed_ip").agg(
        F.count("hashed_consumer_id").alias("consumers"),
        F.sum("n").cast("bigint").alias("payments"),
        F.sum("f").cast("bigint").alias("frauds"),
    )
    top = g.orderBy(F.col("consumers").desc(), F.col("payments").desc(), F.col("hashed_ip").asc()).limit(k)
    w = Window.orderBy(F.col("consumers").desc(), F.col("payments").desc(), F.col("hashed_ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "hashed_ip", "consumers", "payments", "frauds")


def merchant_report(df: DataFrame) -> dict[str, DataFrame]:
    """The merchant pattern results: profile, peak hours, weekend ratio, ages and genders."""
    return {
        "merchant_profile": merchant_profile(df),
        "merchant_peak_hours": merchant_peak_hours(df),
        "merchant_weekend_ratio": merchant_weekend_ratio(df),
        "merchant_age_distribution": merchant_age_distribution(df),
        "merchant_gender_share": merchant_gender_share(df),
    }


def temporal_report(df: DataFrame) -> dict[str, DataFrame]:
    """The temporal pattern results: hourly and daily patterns, time risk and velocity risk."""
    return {
        "hourly_patterns": hourly_patterns(df),
        "daily_patterns": daily_patterns(df),
        "time_risk": time_risk(df),
        "velocity_risk": velocity_risk(df),
    }


def statistical_report(df: DataFrame) -> dict[str, DataFrame]:
    """The statistical pattern results: amounts by label, percentiles, risk bands, tenure and age bins."""
    return {
        "amount_by_label": amount_by_label(df),
        "amount_percentiles": amount_percentiles(df),
        "risk_correlations": risk_correlations(df),
        "risk_factor_rates": risk_factor_rates(df),
        "tenure_fraud_rates": tenure_fraud_rates(df),
        "age_quantile_risk": age_quantile_risk(df),
    }
