"""Analytics jobs over distinct payments, one function per report, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import analytics as AN
from payrisk.operators import cleaning as CL
from payrisk.operators import features as FT
from payrisk.sources.tables import load_payments, table_path


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, frauds and fraud rate in percent."""
    return AN.dataset_summary(load_payments(spark, data_dir))


def daily_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frauds per date, for dates with any."""
    return AN.daily_fraud_counts(load_payments(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str, cutoff: str = "2025-03-15 00:00:00") -> DataFrame:
    """Rows per label on each side of a time cutoff."""
    return AN.class_balance(load_payments(spark, data_dir), cutoff)


def merchant_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: volume, fraud rate, amounts, new-account, high-risk and velocity shares."""
    return AN.merchant_profile(load_payments(spark, data_dir))


def merchant_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the three hours of day with the highest fraud rate."""
    return AN.merchant_peak_hours(load_payments(spark, data_dir))


def merchant_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, weekend fraud rate over weekday fraud rate."""
    return AN.merchant_weekend_ratio(load_payments(spark, data_dir))


def merchant_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the distribution of consumer age."""
    return AN.merchant_age_distribution(load_payments(spark, data_dir))


def merchant_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, the share of payments from each recorded gender."""
    return AN.merchant_gender_share(load_payments(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day: volume, frauds, fraud rate and amounts."""
    return AN.hourly_patterns(load_payments(spark, data_dir))


def daily_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of month: volume, frauds, fraud rate and amounts."""
    return AN.daily_patterns(load_payments(spark, data_dir))


def time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate by hour, day of month and weekend flag in one long table."""
    return AN.time_risk(load_payments(spark, data_dir))


def velocity_risk(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """Fraud rate after bursts of activity against the rest."""
    return AN.velocity_risk(load_payments(spark, data_dir), limit)


def amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of amounts per label."""
    return AN.amount_by_label(load_payments(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated amount percentiles."""
    return AN.amount_percentiles(load_payments(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount percentiles within a 1% rank error."""
    return AN.approx_amount_percentiles(load_payments(spark, data_dir))


def risk_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the rule-based risk bands with the label."""
    return AN.risk_correlations(load_payments(spark, data_dir))


def risk_factor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per value of each rule-based risk band."""
    return AN.risk_factor_rates(load_payments(spark, data_dir))


def tenure_fraud_rates(spark: SparkSession, data_dir: str, hours: float = 24) -> DataFrame:
    """Fraud rate of young against established accounts."""
    return AN.tenure_fraud_rates(load_payments(spark, data_dir), hours)


def age_quantile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per consumer-age quintile."""
    return AN.age_quantile_risk(load_payments(spark, data_dir))


def entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of payments per IP and per consumer."""
    return AN.entity_activity(load_payments(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of gap-filled hourly payment counts."""
    return AN.hourly_volume(load_payments(spark, data_dir))


def amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution summary of amounts."""
    return AN.amount_statistics(load_payments(spark, data_dir))


def incident_comparison(spark: SparkSession, data_dir: str, day: str = "2025-03-11") -> DataFrame:
    """Volume, mean amount and payments per IP before, on and after an incident day."""
    return AN.incident_comparison(load_payments(spark, data_dir), day)


def approx_distinct_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, sketch estimates of distinct consumers and IPs."""
    return AN.approx_distinct_consumers(load_payments(spark, data_dir))


def shared_ip_consumers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """IPs used by the most distinct consumers, with their fraud counts."""
    return AN.shared_ip_consumers(load_payments(spark, data_dir), k)


def payment_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and NULL counts of the required payment columns over the rows as stored."""
    raw = spark.read.parquet(table_path(data_dir, "payments"))
    return CL.validate_table(raw)


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics entry point: validate the featured table, then run all pattern analyses.

    Returns one long table ``(section, result, row)`` with each result row
    rendered as JSON, so the merchant, temporal and statistical results travel
    together; each piece is also available as its own job.
    """
    payments = load_payments(spark, data_dir)
    featured = FT.time_features(payments)
    required = ["merchant_name", "fraud_flag", "amount", "merchant_account_age", "adjusted_pmt_created_at",
                "adjusted_acc_created_at", "consumer_age", "consumer_gender", "hashed_consumer_id"]
    CL.validate_table(featured, required)
    sections = {
        "merchant": AN.merchant_report(payments),
        "temporal": AN.temporal_report(payments),
        "statistical": AN.statistical_report(payments),
    }
    parts = []
    for section, results in sections.items():
        for name, df in results.items():
            parts.append(df.select(F.lit(section).alias("section"), F.lit(name).alias("result"), F.to_json(F.struct("*")).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

