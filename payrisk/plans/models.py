"""Model jobs: train, evaluate, score and validate, each taking ``(spark, data_dir)``.

Features are computed on the whole payment history, so every payment - in
training or scoring - sees its real past. The boosted-tree settings default to
100 rounds of depth 4 at learning rate 0.01 with row and column sampling 0.8.
Training jobs always fit anew and save the model under the shared checkpoint
folder; the jobs that need "the saved model" load the last one.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.operators import evaluation as EV
from payrisk.operators import features as FT
from payrisk.operators import model as MD
from payrisk.operators import scoring as SC
from payrisk.operators.anomalies import anomaly_scores, fit_anomalies, score_limit
from payrisk.operators.explaining import saved_leaves, score_reasons
from payrisk.session import checkpoint_root, scratch_path
from payrisk.sources.sinks import long_metrics, write_csv
from payrisk.sources.tables import load_payments, read_or_none

CUTOFF = "2025-03-15 00:00:00"
MODEL_LAYOUT = 3  # bump when the saved pipeline's layout changes, so stale models are not reused
TS = FT.TS


class SplitError(ValueError):
    """A time split lacks a class, or nothing follows the cutoff."""


def model_table(payments: DataFrame, stats: FT.FeatureStats | None = None) -> DataFrame:
    """Distinct payments with the 23 model inputs, ``label`` and the columns reports need.

    ``stats`` are the feature statistics of the training payments (by default, of all given).
    """
    return FT.model_inputs(FT.feature_table(payments, stats))


def fitted_table(payments: DataFrame, cutoff: str, inclusive: bool = False) -> tuple[DataFrame, FT.FeatureStats]:
    """Model inputs of all payments, measured against those that a model trains on, and these statistics."""
    stats = FT.fit_feature_stats(payments.where(_before(cutoff, inclusive)))
    checkpoint_root(payments.sparkSession)
    return model_table(payments, stats).checkpoint(), stats


def _before(cutoff: str, inclusive: bool) -> Column:
    return F.col(TS) <= C.ntz(cutoff) if inclusive else F.col(TS) < C.ntz(cutoff)


def check_classes(inputs: DataFrame, split_col: str = "split") -> None:
    """Fail unless every split holds both labels (a grouped count of at most four rows)."""
    rows = inputs.groupBy(split_col).agg(F.count_distinct("label").alias("k")).collect()
    bad = [r[split_col] for r in rows if r["k"] < 2]
    if bad or len(rows) < 2:
        raise SplitError(f"splits without both classes: {bad or 'missing split'}")


def split_metrics(scored: DataFrame, threshold: float = 0.5, group: str = "split") -> DataFrame:
    """Per split: rows, positives, ROC AUC, average precision and threshold metrics as (split, metric, value)."""
    base = scored.withColumn("fraud_flag", F.col("label"))
    cm = EV.confusion_counts(base, threshold, group=[group])
    m = EV.metric_columns()
    wide = cm.select(
        group,
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("double").alias("rows"),
        (F.col("tp") + F.col("fn")).cast("double").alias("positives"),
        *[m[k].alias(k) for k in ("accuracy", "precision", "recall", "f1", "f2")],
    )
    auc = EV.roc_auc(base, group=[group])
    ap = EV.average_precision(base, group=[group])
    wide = wide.join(auc, group, "left").join(ap, group, "left")
    cols = ["rows", "positives", "roc_auc", "average_precision", "accuracy", "precision", "recall", "f1", "f2"]
    return long_metrics(wide.select(group, *cols), dataset_col=group).withColumnRenamed("dataset", "split")


def _model_key(data_dir: str, cutoff: str, params: MD.BoostParams, inclusive: bool) -> str:
    raw = f"{MODEL_LAYOUT}|{data_dir}|{cutoff}|{params}|{inclusive}"
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def _model_path(spark: SparkSession, key: str) -> str:
    return f"{checkpoint_root(spark)}/payrisk/models/{key}"


def train_model(
    table: DataFrame, stats: FT.FeatureStats, data_dir: str, cutoff: str = CUTOFF, params: MD.BoostParams | None = None, inclusive: bool = False,
) -> MD.FraudModel:
    """Train on the table's payments before (or, ``inclusive``, at or before) the cutoff, and save the model."""
    params = params or MD.BoostParams()
    key = _model_key(data_dir, cutoff, params, inclusive)
    model = MD.fit_model(table.where(_before(cutoff, inclusive)), params, name=f"gbt_{key}")
    model.stats = stats
    model.save(_model_path(table.sparkSession, key))
    return model


def trained_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, params: MD.BoostParams | None = None, inclusive: bool = False,
) -> MD.FraudModel:
    """The model last saved for a data folder and these settings; trained now if there is none."""
    key = _model_key(data_dir, cutoff, params or MD.BoostParams(), inclusive)
    try:
        return MD.FraudModel.load(_model_path(spark, key))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return train_model(*fitted_table(load_payments(spark, data_dir), cutoff, inclusive), data_dir, cutoff, params, inclusive)


def holdout_model_run(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    params: MD.BoostParams | None = None,
    output_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Train on payments before the cutoff, evaluate on the rest; save model, metrics and flagged payments.

    Fails when either split lacks a class. Returns the metrics table
    ``(split, metric, value)``; ``output_dir`` (default: a fresh folder under the
    checkpoint root) receives the model, the metrics, the flagged test
    payments as CSV and the top-20 feature importances.
    """
    params = params or MD.BoostParams()
    table, stats = fitted_table(load_payments(spark, data_dir), cutoff)
    table = table.withColumn("split", F.when(_before(cutoff, False), "train").otherwise("test"))
    check_classes(table)
    model = train_model(table, stats, data_dir, cutoff, params)
    scored = MD.score(model, table).persist()
    metrics = split_metrics(scored, threshold)
    out = output_dir or scratch_path(spark, "holdout")
    model.save(f"{out}/model")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    flagged = scored.where((F.col("split") == "test") & (F.col(MD.SCORE) >= threshold)).select(
        "payment_id", MD.SCORE, "amount", "hashed_consumer_id"
    )
    write_csv(flagged, f"{out}/high_risk_payments")
    MD.feature_importance(model, spark, 20).write.mode("overwrite").parquet(f"{out}/feature_importance")
    result = spark.read.parquet(f"{out}/metrics")
    scored.unpersist()
    return result


def feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top-20 importances of the holdout model, one-hot slots named ``column=category``."""
    return MD.feature_importance(trained_model(spark, data_dir), spark, k)


def flagged_payment_reasons(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, threshold: float = 0.5, params: MD.BoostParams | None = None,
) -> DataFrame:
    """How much each of the 23 inputs raised or lowered the score of every payment that the saved holdout model flags."""
    model = trained_model(spark, data_dir, cutoff, params)
    leaves = saved_leaves(spark, model, _model_path(spark, _model_key(data_dir, cutoff, params or MD.BoostParams(), False)))
    table = model_table(load_payments(spark, data_dir), model.stats)
    return score_reasons(model, leaves, table.where(~_before(cutoff, False)), threshold)


def future_scoring_run(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, output_dir: str | None = None, threshold: float = 0.5,
) -> DataFrame:
    """Train on payments up to the cutoff and score every later one, with prediction and risk level.

    Fails when no payment follows the cutoff. Writes the review queue (CSV),
    the prediction summary, the classification report and the monetary
    impact under ``output_dir``.
    """
    table, stats = fitted_table(load_payments(spark, data_dir), cutoff, inclusive=True)
    later = table.where(~_before(cutoff, True))
    if later.select("payment_id").limit(1).count() == 0:
        raise SplitError(f"no payment after {cutoff}")
    model = train_model(table, stats, data_dir, cutoff, inclusive=True)
    scored = MD.score(model, later).withColumn("fraud_flag", F.col("label"))
    scored = SC.risk_levels(scored, threshold)
    out = output_dir or scratch_path(spark, "future")
    scored.select("payment_id", TS, "amount", MD.SCORE, "predicted_fraud", "risk_level", "fraud_flag").write.mode("overwrite").parquet(f"{out}/scored")
    s = spark.read.parquet(f"{out}/scored")
    write_csv(SC.review_queue(s), f"{out}/review_queue")
    SC.prediction_summary(s, threshold).write.mode("overwrite").parquet(f"{out}/prediction_summary")
    EV.classification_report(s, threshold).write.mode("overwrite").parquet(f"{out}/classification_report")
    SC.monetary_impact(s, threshold).write.mode("overwrite").parquet(f"{out}/monetary_impact")
    return s.select("payment_id", TS, "amount", MD.SCORE, "predicted_fraud", "risk_level")


def unsupervised_fraud_run(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, share: float = 0.99, output_dir: str | None = None,
) -> DataFrame:
    """Score payments from the cutoff on by how unusual they are against all earlier ones; no label is used.

    ``anomalous`` marks scores above those of at least ``share`` of the earlier payments. The
    model, with its limit and feature statistics, is saved under ``output_dir``. Fails when no
    payment precedes the cutoff.
    """
    table, stats = fitted_table(load_payments(spark, data_dir), cutoff)
    known = table.where(_before(cutoff, False))
    if known.isEmpty():
        raise SplitError(f"no payment before {cutoff}")
    model = fit_anomalies(known, stats)
    model.limit = score_limit(anomaly_scores(model, known), share)
    model.save(spark, f"{output_dir or scratch_path(spark, 'anomalies')}/model")
    scored = anomaly_scores(model, table.where(~_before(cutoff, False)))
    return scored.select("payment_id", "anomaly_score", (F.col("anomaly_score") > model.limit).alias("anomalous"))


def append_scores(scores: DataFrame, path: str) -> DataFrame:
    """Add scores to a score table keyed by (payment_id, model_version) and return the table.

    Files are only ever added, each with the number of its run; readers take a
    key's rows of the latest run, so a rerun replaces its scores, also after a stop.
    """
    spark = scores.sparkSession
    existing = read_or_none(spark, path)
    run = 1 if existing is None else existing.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] + 1
    scores.withColumn("run", F.lit(run).cast("long")).write.mode("append").parquet(path)
    return read_score_table(spark, path)


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest score of each (payment_id, model_version) in a score table."""
    rows, key = spark.read.parquet(path), ["payment_id", "model_version"]
    values = [c for c in rows.columns if c not in (*key, "run")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "run").alias("_v")).select(*key, "_v.*")


def score_range(
    spark: SparkSession, data_dir: str, model: MD.FraudModel, start: str, end: str,
) -> DataFrame:
    """Score payments that landed in ``[start, end)`` with ``model``; features use their full earlier history."""
    payments = load_payments(spark, data_dir)
    table = model_table(payments, model.stats)
    rng = payments.where((F.col("received_at") >= C.ntz(start)) & (F.col("received_at") < C.ntz(end))).select("payment_id")
    todo = table.join(rng, "payment_id", "left_semi")
    scored = MD.score(model, todo)
    return SC.risk_levels(scored, model.threshold).select(
        "payment_id", F.lit(model.name).alias("model_version"), MD.SCORE, "predicted_fraud", "risk_level"
    )


def scheduled_scoring(
    spark: SparkSession, data_dir: str, start: str = "2025-03-22 00:00:00", end: str = "2025-04-01 00:00:00",
    score_table: str | None = None,
) -> DataFrame:
    """Score newly landed payments with the saved holdout model and append them to a score table."""
    model = trained_model(spark, data_dir)
    scored = score_range(spark, data_dir, model, start, end)
    path = score_table or f"{scratch_path(spark, 'scores')}"
    table = append_scores(scored, path)
    return table.join(scored.select("payment_id"), "payment_id", "left_semi")


def _train_rows(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return load_payments(spark, data_dir).where(F.col(TS) < C.ntz(cutoff))


def standardize_stats(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
    columns=("amount", "consumer_age", "consumer_phone_age", "merchant_account_age", "ltv"),
) -> DataFrame:
    """Training mean and population scale of numeric inputs."""
    return MD.standardize_stats(_train_rows(spark, data_dir, cutoff), list(columns))


def one_hot_vocabulary(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Training category slots of the categorical inputs."""
    return MD.one_hot_vocabulary(_train_rows(spark, data_dir, cutoff))


def class_weights(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Per-label training weights in 'ratio' and 'balanced' modes."""
    return MD.class_weights(_train_rows(spark, data_dir, cutoff))


def stratified_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split keeping the fraud share."""
    return MD.stratified_split(load_payments(spark, data_dir), test, seed).select("payment_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded k-fold assignment keeping the fraud share."""
    return MD.stratified_folds(load_payments(spark, data_dir), k, seed).select("payment_id", "label", "fold")


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Time-ordered expanding-window folds."""
    return MD.expanding_folds(load_payments(spark, data_dir), k)


def gapped_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Time-series folds with a one-day gap and a seven-day test horizon."""
    return MD.gapped_folds(load_payments(spark, data_dir), k)


SMOTE_INPUTS = ("amount", "consumer_age", "consumer_phone_age", "merchant_account_age", "ltv")


def standardized_training_rows(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, cols=SMOTE_INPUTS) -> DataFrame:
    """Training payments with ``cols`` median-imputed and standardized on training statistics, plus ``label``."""
    train = _train_rows(spark, data_dir, cutoff).withColumn("label", C.label())
    stats = MD.median_and_scale_stats(train, cols)
    out = [
        ((F.coalesce(C.clean_double(c), F.lit(stats[c][0])) - F.lit(stats[c][1])) / F.lit(stats[c][2])).alias(c)
        for c in cols
    ]
    return train.select("payment_id", "label", *out)


def smote_oversample(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, ratio: float = 1.0, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic fraud rows between real fraud rows and their nearest fraud neighbours."""
    from payrisk.operators.resampling import smote

    return smote(standardized_training_rows(spark, data_dir, cutoff), SMOTE_INPUTS, ratio, 5, seed)
