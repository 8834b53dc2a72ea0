"""Jobs that keep classifiers current: scheduled retraining with promotion, and a model for each risky merchant.

Both train on the inputs and settings of the holdout model. Fits run side by side on at most
about ``most`` rows each; counts and precisions cover every payment.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.operators import evaluation as EV
from payrisk.operators import model as MD
from payrisk.operators.boosting import BoostedTrees, bounded_rows, fit_side_by_side, load_trees, save_trees, score_side_by_side
from payrisk.operators.features import TS, FeatureStats, fit_feature_stats
from payrisk.plans.models import CUTOFF, fitted_table, model_table
from payrisk.plans.validation import TRAIN_ROWS
from payrisk.session import checkpoint_root, scratch_path
from payrisk.sources.tables import load_payments, read_merchants, read_or_none

RUN_TIMES = ("2025-03-15 00:00:00", "2025-03-22 00:00:00", "2025-03-29 00:00:00")
_RUN = (
    "run_at timestamp_ntz, train_rows long, test_rows long, test_frauds long, candidate_auc double, candidate_ap double, "
    "champion_ap double, promoted boolean, model string"
)


def _labels(rows: DataFrame) -> tuple[int, int]:
    """Rows and frauds."""
    found = rows.agg(F.count("*"), F.count_if(C.label() == 1)).first()
    return found[0], found[1]


def champion(spark: SparkSession, registry: str, before: dt.datetime | None = None) -> str | None:
    """Path of the model in use: the one promoted by the latest run (before a time, if given)."""
    log = read_or_none(spark, f"{registry}/runs")
    if log is None:
        return None
    log = log.where("promoted") if before is None else log.where(F.col("promoted") & (F.col("run_at") < F.lit(before)))
    last = log.orderBy(F.desc("run_at")).select("model").first()
    return last and f"{registry}/models/{last['model']}"


def retraining_run(
    spark: SparkSession, data_dir: str, run_times: Sequence[str] = RUN_TIMES, holdout_days: int = 7,
    params: MD.BoostParams | None = None, registry: str | None = None, most: int = TRAIN_ROWS,
) -> DataFrame:
    """Train a candidate at each run time and promote it when it ranks the latest payments better than the champion.

    A candidate learns from the payments more than ``holdout_days`` before its run; it and the champion
    score those in between. The ``registry`` folder (default: a new one) holds the promoted models with
    their fitted statistics and one log row for each run, which is written last and as a whole: a
    run that stopped half-way leaves the champion in use and is done again by the next call, while
    finished runs are not repeated. One row per run, with null metrics where training or
    scored payments lack one of the labels.
    """
    params, registry = params or MD.BoostParams(), registry or scratch_path(spark, "registry")
    checkpoint_root(spark)
    payments = load_payments(spark, data_dir).checkpoint()
    wanted = sorted(dt.datetime.fromisoformat(t) for t in run_times)
    log = read_or_none(spark, f"{registry}/runs")
    done = {r["run_at"] for r in log.select("run_at").collect()} if log is not None else set()
    todo = [t for t in wanted if t not in done]

    # Candidates don't depend on each other, so all are trained at once.
    stats: dict[int, FeatureStats] = {}
    tables, sizes, parts = {}, {}, []
    for i, run_at in enumerate(todo):
        start = F.lit(run_at - dt.timedelta(days=holdout_days))
        known = payments.where(F.col(TS) < F.lit(run_at))
        early = known.where(F.col(TS) < start)
        sizes[i] = (_labels(early), _labels(known.where(F.col(TS) >= start)))
        if all(0 < frauds < rows for rows, frauds in sizes[i]):
            stats[i] = fit_feature_stats(early)
            table = model_table(known, stats[i]).checkpoint()
            tables[i] = table.where(F.col(TS) >= start)
            parts.append(bounded_rows(MD.class_weight_column(table.where(F.col(TS) < start)), most).withColumn("fit", F.lit(i)))
    fitted = fit_side_by_side(reduce(DataFrame.unionByName, parts), dict.fromkeys(stats, params)) if parts else {}

    for i, run_at in enumerate(todo):
        (train_rows, _), (test_rows, test_frauds) = sizes[i]
        auc = ap = champion_ap = None
        promoted, name = False, f"model-{run_at:%Y%m%dT%H%M%S}"
        if i in fitted:
            auc, ap = _ranking(tables[i], fitted[i])
            current = champion(spark, registry, run_at)
            if current:
                model, facts = load_trees(spark, current)
                known = model_table(payments.where(F.col(TS) < F.lit(run_at)), FeatureStats(**facts["stats"]))
                champion_ap = _ranking(known.where(F.col(TS) >= F.lit(run_at - dt.timedelta(days=holdout_days))), model)[1]
            promoted = champion_ap is None or ap > champion_ap
            if promoted:
                name = f"{name}-{uuid.uuid4().hex[:8]}"  # a stopped run may have left a model
                save_trees(spark, f"{registry}/models/{name}", fitted[i], {"stats": asdict(stats[i]), "params": asdict(params)})
        row = (run_at, train_rows, test_rows, test_frauds, auc, ap, champion_ap, promoted, name if promoted else None)
        spark.createDataFrame([row], _RUN).coalesce(1).write.mode("append").parquet(f"{registry}/runs")
    log = spark.createDataFrame([], _RUN) if not wanted else spark.read.parquet(f"{registry}/runs")
    return log.where(F.col("run_at").isin(wanted)).drop("model")


def _ranking(table: DataFrame, model: BoostedTrees) -> tuple[float, float]:
    """ROC AUC and average precision of a model on a table of inputs."""
    scored = score_side_by_side(table.withColumn("fit", F.lit(0)), {0: [model]}, "fit")
    scored = scored.select(F.col("label").alias("fraud_flag"), F.get("scores", F.lit(0)).alias(MD.SCORE)).checkpoint()
    return EV.roc_auc(scored).first()[0], EV.average_precision(scored).first()[0]


def _name_key(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def high_risk_merchants(merchants: DataFrame, cutoff: str) -> DataFrame:
    """``(merchant_id, merchant_name, merchant_key)`` of merchants whose latest registration before the cutoff is high-risk."""
    latest = Window.partitionBy("merchant_key").orderBy(F.desc("onboarded_at"), F.desc("merchant_id"))
    known = merchants.where(F.col("onboarded_at") < C.ntz(cutoff)).withColumn("merchant_key", _name_key("merchant_name"))
    known = known.withColumn("_r", F.row_number().over(latest)).where("_r = 1 and risk_tier = 'high'")
    return known.select("merchant_id", "merchant_name", "merchant_key")


def merchant_model_run(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, params: MD.BoostParams | None = None,
    output_dir: str | None = None, most: int = TRAIN_ROWS,
) -> DataFrame:
    """Train a model for each high-risk merchant and compare it with the shared one on the merchant's later payments.

    One row per merchant in scope. Models that beat the shared one are saved below ``output_dir``
    (default: a new folder), each under its ``merchant_id``. Merchants are a small, fixed table.
    """
    params, out = params or MD.BoostParams(), output_dir or scratch_path(spark, "merchant-models")
    scope = high_risk_merchants(read_merchants(spark, data_dir), cutoff).withColumn("fit", F.row_number().over(Window.orderBy("merchant_id")))
    scope = scope.checkpoint()
    table, stats = fitted_table(load_payments(spark, data_dir), cutoff)
    table = table.withColumn("merchant_key", _name_key("merchant_name")).join(F.broadcast(scope.select("merchant_key", "fit")), "merchant_key", "left")
    table = table.withColumn("early", F.col(TS) < C.ntz(cutoff)).checkpoint()
    fraud = F.col("label") == 1
    per_fit = table.where("fit is not null").groupBy("fit").agg(
        F.count_if("early").alias("train_rows"), F.count_if(F.col("early") & fraud).alias("train_frauds"),
        F.count_if(~F.col("early")).alias("test_rows"), F.count_if(~F.col("early") & fraud).alias("test_frauds"),
    )
    sizes = scope.join(per_fit, "fit", "left").na.fill(0).checkpoint()
    usable = [r for r in sizes.collect() if 0 < r["train_frauds"] < r["train_rows"] and 0 < r["test_frauds"] < r["test_rows"]]

    # The shared model is fit 0; each merchant's rows are thinned by its own share, and weighted by its own frauds.
    early = table.where("early")
    parts = [bounded_rows(MD.class_weight_column(early.drop("fit")), most).withColumn("fit", F.lit(0))]
    if usable:
        shares = [(r["fit"], min(1.0, most / r["train_rows"]), (r["train_rows"] - r["train_frauds"]) / r["train_frauds"]) for r in usable]
        shares = spark.createDataFrame(shares, "fit int, share double, fraud_weight double")
        own = early.join(F.broadcast(shares), "fit").where(F.pmod(F.xxhash64("payment_id"), F.lit(1 << 30)) <= F.col("share") * (1 << 30))
        parts.append(own.withColumn("weight", F.when(fraud, F.col("fraud_weight")).otherwise(1.0)).drop("share", "fraud_weight"))
    models = fit_side_by_side(reduce(DataFrame.unionByName, parts), dict.fromkeys([0, *[r["fit"] for r in usable]], params))

    tested = table.where("not early and fit is not null")
    pairs = {r["fit"]: [models[r["fit"]], models[0]] for r in usable}
    scored = score_side_by_side(tested, pairs, "fit").where(F.size("scores") == 2)
    scored = scored.select("fit", F.col("label").alias("fraud_flag"), F.posexplode("scores").alias("shared", MD.SCORE)).checkpoint()
    ap = EV.average_precision(scored, group=["fit", "shared"]).groupBy("fit").agg(
        F.max(F.when(F.col("shared") == 0, F.col("average_precision"))).alias("own_ap"),
        F.max(F.when(F.col("shared") == 1, F.col("average_precision"))).alias("shared_ap"),
    )
    result = sizes.join(ap, "fit", "left").withColumn("use_own", F.coalesce(F.col("own_ap") > F.col("shared_ap"), F.lit(False))).checkpoint()
    for row in result.where("use_own").select("fit", "merchant_id").collect():
        save_trees(spark, f"{out}/{row['merchant_id']}", models[row["fit"]], {"stats": asdict(stats), "params": asdict(params)})
    return result.drop("fit", "merchant_key").select("merchant_id", "merchant_name", "train_rows", "train_frauds", "test_rows", "test_frauds", "own_ap", "shared_ap", "use_own")
