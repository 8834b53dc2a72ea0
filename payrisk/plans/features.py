"""Feature jobs: one function per feature table, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the payment tables as Parquet
(``payments.parquet``, ...). Every job reads distinct payments and returns a
lazy DataFrame with one row per payment (or per consumer / hour where said).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.operators import cleaning as CL
from payrisk.operators import evaluation as EV
from payrisk.operators import features as FT
from payrisk.operators.distributions import correlation_matrix as correlations
from payrisk.session import checkpoint_root, stored
from payrisk.sources.tables import load_payments


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per payment: categories filled, numeric medians imputed, missing labels 0."""
    return CL.clean_payments(load_payments(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account age in hours, calendar parts of payment time and the account-age band."""
    d = FT.time_features(load_payments(spark, data_dir))
    return d.select("payment_id", "account_age_hours", "payment_hour", "payment_day", "payment_date", "is_weekend", "account_age_risk")


def identity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and phone matches between checkout and account, and whether either differs."""
    return FT.identity_features(load_payments(spark, data_dir)).select("payment_id", "email_match", "phone_match", "identity_mismatch")


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount band and consumer-age flag used as model inputs."""
    return FT.risk_bands(load_payments(spark, data_dir)).select("payment_id", "amount_risk", "consumer_age_risk")


def amount_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount z-score and tie-averaged percentile rank among all payments."""
    return FT.amount_standing(load_payments(spark, data_dir)).select("payment_id", "amount_zscore", "amount_percentile")


def prior_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's earlier payments in the previous hour and day."""
    return FT.prior_velocity(load_payments(spark, data_dir)).select("payment_id", "tx_count_1H", "tx_count_24H")


def shifted_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy velocity counts that include the current payment except at a history's start."""
    return FT.shifted_velocity(load_payments(spark, data_dir)).select("payment_id", "tx_count_1H", "tx_count_24H")


def trailing_row_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount and account age of the consumer's previous three payments."""
    return FT.trailing_row_mean(load_payments(spark, data_dir)).select(
        "payment_id", "amount_rolling_mean", "account_age_hours_rolling_mean"
    )


def trailing_time_mean(spark: SparkSession, data_dir: str, width_hours: int = 24) -> DataFrame:
    """Mean of previous-payment amounts over the consumer's last day."""
    return FT.trailing_time_mean(load_payments(spark, data_dir), width_hours * FT.HOUR_US).select("payment_id", "amount_mean_24h")


def consumer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position in the consumer's history and seconds since the previous payment."""
    return FT.consumer_sequence(load_payments(spark, data_dir)).select("payment_id", "payment_seq", "seconds_since_previous")


def expanding_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount z-score against the consumer's own history so far."""
    return FT.expanding_zscore(load_payments(spark, data_dir)).select("payment_id", "amount_zscore_consumer")


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant's overall fraud rate on each payment (reports only: it uses every label)."""
    return FT.group_fraud_rate(load_payments(spark, data_dir)).select("payment_id", "merchant_name", "merchant_fraud_rate")


def expanding_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant's fraud rate over strictly earlier payments."""
    return FT.expanding_fraud_rate(load_payments(spark, data_dir)).select("payment_id", "merchant_prior_fraud_rate")


def device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud rate of earlier payments from the same device kind."""
    return FT.device_risk(load_payments(spark, data_dir)).select("payment_id", "device_risk")


def entity_velocity(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Payments in the last hour by the same consumer and IP, flagged above the rate limit."""
    return FT.entity_velocity(load_payments(spark, data_dir), limit).select(
        "payment_id", "consumer_count_1h", "ip_count_1h", "over_limit"
    )


def features_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-03-15 00:00:00") -> DataFrame:
    """Point-in-time consumer features at ``as_of`` from strictly earlier payments."""
    return FT.features_as_of(load_payments(spark, data_dir), as_of)


def rolling_trend(spark: SparkSession, data_dir: str, width: int = 6) -> DataFrame:
    """Gap-filled hourly volume with a trailing mean trend line."""
    return FT.rolling_trend(load_payments(spark, data_dir), width)


def weak_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Heuristic labels from amount and account age."""
    return FT.weak_labels(load_payments(spark, data_dir), strict=strict).select("payment_id", "heuristic_score", "weak_label")


def business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payment falls inside Tokyo business hours."""
    return FT.business_hours(load_payments(spark, data_dir)).select("payment_id", "in_business_hours")


def amount_vs_merchant_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount relative to its merchant's mean amount."""
    return FT.amount_vs_merchant_avg(load_payments(spark, data_dir)).select("payment_id", "merchant_avg", "amount_ratio")


def weighted_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted rule score and its flag."""
    return FT.weighted_risk_score(load_payments(spark, data_dir)).select("payment_id", "risk_score", "flagged")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 model inputs per payment, categories filled and numeric gaps median-imputed."""
    payments = stored(load_payments(spark, data_dir), "payments")
    d = stored(FT.model_inputs(FT.feature_table(payments), keep=("payment_id",)), "model-inputs")
    numeric_gaps = ["consumer_phone_age", "merchant_account_age", "ltv", "consumer_age",
                    "account_age_hours", "amount_zscore", "amount_percentile",
                    "amount_rolling_mean", "account_age_hours_rolling_mean"]
    d = CL.impute_median(d, numeric_gaps)
    return d.select("payment_id", *FT.NUMERIC_FEATURES, *FT.CATEGORICAL_FEATURES).withColumn(
        "payment_id", F.col("payment_id").cast("bigint")
    )


def feature_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The numeric model inputs most positively correlated with the fraud label."""
    return FT.feature_correlations(load_payments(spark, data_dir), k)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every numeric model input with every other and with the fraud label."""
    payments, gaps = stored(load_payments(spark, data_dir), "payments"), ["consumer_phone_age", "merchant_account_age", "ltv", "consumer_age"]
    d = FT.feature_table(payments).withColumn("fraud_flag", C.label())
    d = CL.impute_median(d, gaps, CL.median_stats(payments, gaps))
    return correlations(stored(d.select("fraud_flag", *FT.NUMERIC_FEATURES), "numeric-inputs"), ["fraud_flag", *FT.NUMERIC_FEATURES])


def risk_score_comparison(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """How well each published weighting of the rule-based risk score ranks and flags fraud."""
    checkpoint_root(spark)
    scores = FT.risk_scores(load_payments(spark, data_dir)).checkpoint()
    hit = F.col("risk_score") >= threshold
    flagged = scores.groupBy("weighting").agg(F.count_if(hit).alias("flagged"), F.count_if(hit & (F.col("fraud_flag") == 1)).alias("flagged_frauds"))
    auc = EV.roc_auc(scores, "risk_score", ["weighting"]).join(EV.average_precision(scores, "risk_score", ["weighting"]), "weighting")
    return flagged.join(auc, "weighting").select("weighting", "roc_auc", "average_precision", "flagged", "flagged_frauds")
