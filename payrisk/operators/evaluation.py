"""Evaluation of scores against labels: confusion counts, threshold metrics and curves.

Inputs carry a score column (``fraud_probability``) and a label column
(``fraud_flag``, NULL read as 0). Curves share one table: positives and
negatives per distinct score, summed from the highest score down by
:func:`ordered_prefix`. Areas are sums over that table, with each point's
predecessor recovered from the exclusive running sums, so no step needs the
whole curve in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.columns import zero_div
from payrisk.functions.ordering import ordered_prefix

SCORE = "fraud_probability"


def _y() -> F.Column:
    return C.label("fraud_flag")


def confusion_counts(df: DataFrame, threshold: float = 0.5, score: str = SCORE, group=()) -> DataFrame:
    """tn, fp, fn, tp at ``score >= threshold``."""
    pred = F.col(score) >= threshold
    y = _y() == 1
    return df.groupBy(*group).agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def metric_columns(beta2: bool = True) -> dict[str, F.Column]:
    """Accuracy, precision, recall, F1, F2 and false-positive rate from tp/fp/tn/fn columns.

    A zero denominator gives 0.
    """
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    p = zero_div(tp, tp + fp)
    r = zero_div(tp, tp + fn)
    out = {
        "accuracy": zero_div(tp + tn, tp + fp + tn + fn),
        "precision": p,
        "recall": r,
        "f1": zero_div(2 * p * r, p + r),
    }
    if beta2:
        out["f2"] = zero_div(5 * p * r, 4 * p + r)
    out["false_positive_rate"] = zero_div(fp, fp + tn)
    return out


def threshold_metrics(df: DataFrame, threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """Accuracy, precision, recall, F1, F2 and false-positive rate at a threshold."""
    cm = confusion_counts(df, threshold, score)
    m = metric_columns()
    return cm.select(*[v.alias(k) for k, v in m.items()])


def score_table(df: DataFrame, score: str = SCORE, group=()) -> DataFrame:
    """Per distinct score (per group): positives, negatives and their running sums from the top.

    Columns: group..., score, pos, neg, tp, fp (inclusive running sums), P, N.
    Scores are probabilities, so the running sums use slices of the log-odds, which
    are fine near 0 and 1, where models put most scores (values outside still
    sort correctly, in the end slices), and need no extra pass over the data.
    """
    p = F.greatest(F.least(F.col("s").cast("double"), F.lit(1 - 1e-9)), F.lit(1e-9))
    per = df.where(F.col(score).isNotNull()).groupBy(*group, F.col(score).alias("s")).agg(
        F.sum(_y()).cast("bigint").alias("pos"), F.count_if(_y() == 0).cast("bigint").alias("neg")
    )
    cum = ordered_prefix(per, [("s", False)], {"tp": F.col("pos"), "fp": F.col("neg")}, group=group, inclusive=True,
                         slices=-F.floor(F.ln(p / (1 - p)) * 64), totals=True)
    return cum.withColumnsRenamed({"tp_total": "P", "fp_total": "N"})


def roc_curve(df: DataFrame, score: str = SCORE) -> DataFrame:
    """One (fpr, tpr) point per distinct score, plus the origin with a NULL threshold."""
    t = score_table(df, score)
    pts = t.select(
        F.col("s").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def roc_auc(df: DataFrame, score: str = SCORE, group=()) -> DataFrame:
    """Trapezoid area under the ROC curve, ties handled per distinct score; NULL with one class.

    Segment ``i`` adds ``neg_i / N * (tpr_i + tpr_(i-1)) / 2``, and
    ``tpr_i + tpr_(i-1) = (2 tp_i - pos_i) / P``.
    """
    t = score_table(df, score, group)
    g = t.groupBy(*group).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))).alias("_a"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (2.0 * F.col("P") * F.col("N")))
    return g.select(*group, auc.alias("roc_auc"))


def pr_curve(df: DataFrame, score: str = SCORE) -> DataFrame:
    """One (precision, recall) point per distinct score, plus recall 0 with precision 1."""
    t = score_table(df, score)
    pts = t.select(
        F.col("s").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
    )
    start = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return start.unionByName(pts)


def _pr_terms(t: DataFrame) -> DataFrame:
    tpx = F.col("tp") - F.col("pos")
    fpx = F.col("fp") - F.col("neg")
    prev_p = F.when(tpx + fpx == 0, F.lit(1.0)).otherwise(tpx / (tpx + fpx))
    return t.withColumns({"_prec": F.col("tp") / (F.col("tp") + F.col("fp")), "_prev": prev_p})


def average_precision(df: DataFrame, score: str = SCORE, group=()) -> DataFrame:
    """Step-wise area under the precision-recall curve; NULL without positives."""
    t = _pr_terms(score_table(df, score, group))
    g = t.groupBy(*group).agg(F.sum(F.col("pos") * F.col("_prec")).alias("_a"), F.first("P").alias("P"))
    return g.select(*group, F.when(F.col("P") > 0, F.col("_a") / F.col("P")).alias("average_precision"))


def pr_auc(df: DataFrame, score: str = SCORE, group=()) -> DataFrame:
    """Trapezoid area under the precision-recall curve from (recall 0, precision 1); NULL without positives."""
    t = _pr_terms(score_table(df, score, group))
    g = t.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("_prec") + F.col("_prev")) / 2).alias("_a"), F.first("P").alias("P")
    )
    return g.select(*group, F.when(F.col("P") > 0, F.col("_a") / F.col("P")).alias("pr_auc"))


def precision_at_recall(df: DataFrame, target: float = 0.8, score: str = SCORE) -> DataFrame:
    """Precision interpolated linearly in recall at ``target``.

    Between A, the last curve point (from the highest score down, after the
    recall-0 start point) with recall below the target, and B, the first with
    recall at or above it. NULL when no point reaches the target.
    """
    t = score_table(df, score).where(F.col("P") > 0)
    pts = t.select(
        "s", (F.col("tp") / F.col("P")).alias("r"), (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("p")
    )
    g = pts.agg(
        F.min_by(F.struct("r", "p"), F.when(F.col("r") < target, F.col("s"))).alias("A"),
        F.max_by(F.struct("r", "p"), F.when(F.col("r") >= target, F.col("s"))).alias("B"),
        F.count_if(F.col("r") < target).alias("na"),
    )
    ar = F.when(F.col("na") > 0, F.col("A.r")).otherwise(F.lit(0.0))
    ap = F.when(F.col("na") > 0, F.col("A.p")).otherwise(F.lit(1.0))
    br, bp = F.col("B.r"), F.col("B.p")
    val = F.when(br.isNull(), F.lit(None).cast("double")).when(br == target, bp).otherwise(
        ap + (bp - ap) * (F.lit(target) - ar) / (br - ar)
    )
    return g.select(F.lit(float(target)).alias("target_recall"), val.alias("precision"))


def optimal_threshold(df: DataFrame, n: int = 100, beta: float = 1.0, score: str = SCORE) -> DataFrame:
    """The grid threshold ``i / (n - 1)`` with the best F-beta; the lowest among ties.

    Scores are counted once into ``n`` grid buckets (a partial aggregate of at
    most ``n + 1`` groups); each candidate then sums the buckets at or above it.
    """
    spark = df.sparkSession
    step = n - 1
    s = F.col(score)
    b0 = F.floor(s * step).cast("int")
    # exact grid comparison: the bucket is the largest i with i / step <= score
    b1 = F.when((b0 + 1) / F.lit(float(step)) <= s, b0 + 1).when(b0 / F.lit(float(step)) > s, b0 - 1).otherwise(b0)
    b = F.least(F.greatest(b1, F.lit(-1)), F.lit(step))
    per = df.where(s.isNotNull()).groupBy(b.alias("b")).agg(
        F.sum(_y()).cast("bigint").alias("pos"), F.count_if(_y() == 0).cast("bigint").alias("neg")
    )
    grid = spark.range(0, n).select(F.col("id").cast("int").alias("i"))
    cross = grid.crossJoin(F.broadcast(per))  # both sides hold at most n + 1 rows
    g = cross.groupBy("i").agg(
        F.sum(F.when(F.col("b") >= F.col("i"), F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("b") >= F.col("i"), F.col("neg")).otherwise(0)).alias("fp"),
        F.sum("pos").alias("P"),
    )
    tp, fp, P = (F.col(c).cast("double") for c in ("tp", "fp", "P"))
    prec = zero_div(tp, tp + fp)
    rec = zero_div(tp, P)
    b2 = beta * beta
    f = zero_div((1 + b2) * prec * rec, b2 * prec + rec)
    scored = g.select((F.col("i") / F.lit(float(step))).alias("threshold"), f.alias("f_score"), prec.alias("precision"), rec.alias("recall"))
    return scored.orderBy(F.col("f_score").desc(), F.col("threshold").asc()).limit(1)


def classification_report(df: DataFrame, threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted means."""
    cm = confusion_counts(df, threshold, score)
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = zero_div(tp, tp + fp), zero_div(tp, tp + fn)
    p0, r0 = zero_div(tn, tn + fn), zero_div(tn, tn + fp)
    f1_1 = zero_div(2 * p1 * r1, p1 + r1)
    f1_0 = zero_div(2 * p0 * r0, p0 + r0)
    s1 = (F.col("tp") + F.col("fn")).cast("bigint")
    s0 = (F.col("tn") + F.col("fp")).cast("bigint")
    n = (s0 + s1).cast("bigint")
    acc = zero_div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    def wavg(a, b):
        return zero_div(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return cm.select(F.inline(rows))


# Performance targets: observed precision, recall and F1 must reach the target; the
# false-positive rate must stay at or below it.
TARGETS = (
    ("precision", "min_precision", "min"),
    ("recall", "min_recall", "min"),
    ("f1", "min_f1", "min"),
    ("false_positive_rate", "max_false_positive_rate", "max"),
)


def check_targets(df: DataFrame, targets: Mapping[str, float] | DataFrame, threshold: float = 0.5, score: str = SCORE) -> DataFrame:
    """Pass or fail of precision, recall, F1 and false-positive rate against their targets.

    ``targets`` is either a mapping of setting name to value or the settings
    table (section ``targets``), which is small and joined as a broadcast.
    """
    m = threshold_metrics(df, threshold, score)
    entries = F.array(*[F.struct(F.lit(k).alias("metric"), F.lit(s).alias("setting"), F.lit(d).alias("dir"), F.col(k).alias("observed")) for k, s, d in TARGETS])
    long = m.select(F.inline(entries))
    if isinstance(targets, DataFrame):
        tt = targets.where(F.col("section") == "targets").select(F.col("name").alias("setting"), F.col("value").alias("target"))
    else:
        spark: SparkSession = df.sparkSession
        tt = spark.createDataFrame([(k, float(v)) for k, v in targets.items()], "setting string, target double")
    j = long.join(F.broadcast(tt), "setting", "left")
    passed = F.when(F.col("dir") == "min", F.col("observed") >= F.col("target")).otherwise(F.col("observed") <= F.col("target"))
    return j.select("metric", "observed", "target", passed.alias("passed"))
