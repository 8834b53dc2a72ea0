"""Jobs over scored payments: triage, evaluation and alerts, each taking ``(spark, data_dir)``.

A payment's score is its current one: the latest non-null score row, ties to
the larger model version (:func:`payrisk.sources.tables.current_scores`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import evaluation as EV
from payrisk.operators import rules as RU
from payrisk.operators import scoring as SC
from payrisk.session import scratch_path
from payrisk.sources.sinks import write_csv
from payrisk.sources.tables import (
    load_current_scores,
    load_payments,
    load_scored_payments,
    read_merchants,
    read_scores,
    read_settings,
    scored_payments,
    setting_values,
    table_path,
)

SCORE = "fraud_probability"


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one score that counts per payment."""
    return load_current_scores(spark, data_dir)


def risk_levels(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Binary prediction and four-level risk band per scored payment."""
    return SC.risk_levels(load_scored_payments(spark, data_dir), threshold).select(
        "payment_id", SCORE, "predicted_fraud", "risk_level"
    )


def high_risk_payments(spark: SparkSession, data_dir: str, threshold: float = 0.5, export_path: str | None = None) -> DataFrame:
    """Payments scoring at or above the flag threshold, also written as a CSV folder (default: a fresh one)."""
    out = SC.high_risk_payments(load_scored_payments(spark, data_dir), threshold)
    write_csv(out, export_path or scratch_path(spark, "export"))
    return out


def review_queue(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """High and Very High payments for manual review, also written as a CSV folder (default: a fresh one)."""
    out = SC.review_queue(load_scored_payments(spark, data_dir))
    write_csv(out, export_path or scratch_path(spark, "export"))
    return out


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of scored payments."""
    return SC.prediction_summary(load_scored_payments(spark, data_dir))


def risk_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored payments by risk level and label."""
    return SC.risk_crosstab(load_scored_payments(spark, data_dir))


def daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: predicted and actual frauds, amount and volume."""
    return SC.daily_predictions(load_scored_payments(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Score distribution per label in equal-width bins."""
    return SC.score_histogram(load_scored_payments(spark, data_dir), bins)


def monetary_impact(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Amounts prevented, wrongly flagged and missed."""
    return SC.monetary_impact(load_scored_payments(spark, data_dir), threshold)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share, amount and mean score per risk level."""
    return SC.risk_distribution(load_scored_payments(spark, data_dir))


def window_patterns(spark: SparkSession, data_dir: str, width_hours: int = 1) -> DataFrame:
    """Per fixed window: payments, amount, mean score and flagged count (unscored payments count in volume)."""
    return SC.window_patterns(load_scored_payments(spark, data_dir, how="left"), width_hours)


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: volume, frauds, money at stake and threshold metrics."""
    return SC.daily_report(load_scored_payments(spark, data_dir))


def rescore_comparison(spark: SparkSession, data_dir: str, old: str = "gbt_2025_02", new: str = "gbt_2025_03") -> DataFrame:
    """Score shift and flag agreement between two model versions."""
    scores = read_scores(spark, table_path(data_dir, "payment_scores"))
    return SC.rescore_comparison(scores, load_payments(spark, data_dir), old, new)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """True and false positives and negatives at a threshold."""
    return EV.confusion_counts(load_scored_payments(spark, data_dir), threshold)


def threshold_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1, F2 and false-positive rate at a threshold."""
    return EV.threshold_metrics(load_scored_payments(spark, data_dir), threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points, one per distinct score, from the origin."""
    return EV.roc_curve(load_scored_payments(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the ROC curve."""
    return EV.roc_auc(load_scored_payments(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points plus the recall-zero point."""
    return EV.pr_curve(load_scored_payments(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return EV.average_precision(load_scored_payments(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve."""
    return EV.pr_auc(load_scored_payments(spark, data_dir))


def optimal_threshold(spark: SparkSession, data_dir: str, n: int = 100, beta: float = 1.0) -> DataFrame:
    """The grid threshold that maximizes F-beta."""
    return EV.optimal_threshold(load_scored_payments(spark, data_dir), n, beta)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return EV.classification_report(load_scored_payments(spark, data_dir))


def precision_at_recall(spark: SparkSession, data_dir: str, target: float = 0.8) -> DataFrame:
    """Precision interpolated at a target recall."""
    return EV.precision_at_recall(load_scored_payments(spark, data_dir), target)


def check_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail against the configured performance targets."""
    return EV.check_targets(load_scored_payments(spark, data_dir), read_settings(spark, data_dir))


# ------------------------------------------------------------------------------ alerts


def high_risk_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments at or above the configured alert threshold, with the alert's totals."""
    thr = setting_values(read_settings(spark, data_dir), "alerting").get("alert_threshold", 0.8)
    return RU.high_risk_alert(load_scored_payments(spark, data_dir), thr)


def decide(spark: SparkSession, data_dir: str, threshold: float = 0.7, use_rules: bool = True) -> DataFrame:
    """Accept or reject per scored payment from score and business rules."""
    violations = RU.rule_violations(load_payments(spark, data_dir))
    d = RU.decide(scored_payments(violations, load_current_scores(spark, data_dir)), threshold, use_rules)
    return d.select("payment_id", SCORE, "violation_count", "decision")


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with both a very high score and a large amount (configured limits)."""
    s = setting_values(read_settings(spark, data_dir), "high_risk")
    return RU.critical_alerts(load_scored_payments(spark, data_dir), s.get("critical_score", 0.9), s.get("critical_min_amount", 10_000))


def consecutive_alerts(spark: SparkSession, data_dir: str, n: int = 3, score: float = 0.9) -> DataFrame:
    """Consumers whose last few payments in quick succession all scored very high."""
    return RU.consecutive_alerts(load_scored_payments(spark, data_dir, how="left"), n, score)


def amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above the single limit or pushing a consumer's daily total above the daily limit."""
    s = setting_values(read_settings(spark, data_dir), "amount")
    return RU.amount_limits(load_payments(spark, data_dir), s.get("single_limit", 100_000), s.get("daily_limit", 1_000_000))


def merchant_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of tier-based merchant single and daily limits."""
    return RU.merchant_limits(load_payments(spark, data_dir), read_merchants(spark, data_dir), read_settings(spark, data_dir))


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard pluggable rule set over all payments, scored or not, as alerts in one schema."""
    settings = read_settings(spark, data_dir)
    cfg = {sec: setting_values(settings, sec) for sec in ("alerting", "high_risk", "volume", "amount")}
    return RU.evaluate_alerts(load_scored_payments(spark, data_dir, "left"), RU.default_alert_rules(cfg))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business rules each payment breaks, in a fixed order."""
    return RU.rule_violations(load_payments(spark, data_dir)).select("payment_id", "violations")


def prior_fraud_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payment's IP had a fraud strictly before it."""
    return RU.prior_fraud_link(load_payments(spark, data_dir)).select("payment_id", "ip_prior_fraud")


def heuristic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-only fraud suspicion per payment."""
    return RU.heuristic_flag(load_payments(spark, data_dir)).select("payment_id", "suspicious")


def window_kpis(spark: SparkSession, data_dir: str, width_hours: int = 1) -> DataFrame:
    """Per hour window: volume, new-account share, mean amount and fraud rate."""
    return RU.window_kpis(load_payments(spark, data_dir), width_hours)


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert row per hourly KPI strictly above its limit."""
    return RU.kpi_alerts(RU.window_kpis(load_payments(spark, data_dir)))


def volume_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours far above the previous week's hourly average (configured surge percent)."""
    s = setting_values(read_settings(spark, data_dir), "volume")
    hours = int(s.get("baseline_days", 7) * 24)
    return RU.volume_surge(load_payments(spark, data_dir), s.get("surge_pct", 200), hours)


def amount_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments far above the consumer's earlier average (configured surge percent)."""
    s = setting_values(read_settings(spark, data_dir), "amount")
    return RU.amount_surge(load_payments(spark, data_dir), s.get("surge_pct", 300))


def pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity, new-account and merchant-risk pattern rules fired per payment (configured limits)."""
    s = setting_values(read_settings(spark, data_dir), "patterns")
    return RU.pattern_alerts(
        load_payments(spark, data_dir), s.get("velocity_per_hour", 10), s.get("new_account_hours", 24), s.get("merchant_risk", 0.7)
    )


def amount_anomalies(spark: SparkSession, data_dir: str, z: float = 3.0) -> DataFrame:
    """Payments more than ``z`` standard deviations from the mean amount."""
    return RU.amount_anomalies(load_payments(spark, data_dir), z)

