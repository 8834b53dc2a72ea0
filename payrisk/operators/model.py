"""Model training, scoring and validation splits on MLlib.

The preprocessing is fitted on training rows only and saved with the model:

* numeric inputs: NULLs become the exact training median, then values are
  centred and divided by the training *population* standard deviation (1 for
  a constant column) - a ``SQLTransformer`` holding the fitted numbers;
* categorical inputs: one slot per training category in code-point order;
  unseen values encode as all zeros (``StringIndexer`` with ``keep`` puts them
  at the last index, which the ``OneHotEncoder`` drops);
* boosted trees (:mod:`payrisk.operators.trees`) with a per-row weight offsetting the rarity of fraud.

Only fitted statistics (a few numbers per input column) reach the Spark
driver; training and scoring run on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.ordering import exact_medians, ordered_prefix
from payrisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TS, FeatureStats
from payrisk.operators.trees import fit_boosted_trees

SCORE = "fraud_probability"


@dataclass
class BoostParams:
    """Boosted-tree settings: rounds, depth, learning rate, row and column sampling, seed."""

    rounds: int = 100
    max_depth: int = 4
    learning_rate: float = 0.01
    subsample: float = 0.8
    colsample: float = 0.8
    seed: int = 42
    min_instances_per_node: int = 1

    def classifier(self, weight_col: str | None = "weight") -> GBTClassifier:
        gbt = GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(self.colsample),
            seed=self.seed,
            minInstancesPerNode=self.min_instances_per_node,
            cacheNodeIds=True,
            checkpointInterval=10,
        )
        if weight_col:
            gbt.setWeightCol(weight_col)
        return gbt


@dataclass
class FraudModel:
    """A fitted pipeline with its decision threshold, input lists and the statistics behind its features."""

    pipeline: PipelineModel
    threshold: float = 0.5
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
    name: str = "gbt"
    stats: FeatureStats | None = None

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = {"threshold": self.threshold, "numeric": self.numeric, "categorical": self.categorical, "name": self.name,
                "stats": self.stats and asdict(self.stats)}
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(path: str) -> FraudModel:
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        stats = meta["stats"] and FeatureStats(**meta["stats"])
        return FraudModel(PipelineModel.load(f"{path}/pipeline"), meta["threshold"], meta["numeric"], meta["categorical"], meta["name"], stats)

    def feature_names(self) -> list[str]:
        """Numeric names, then ``column=category`` for each one-hot slot, in vector order."""
        indexers = [s for s in self.pipeline.stages if hasattr(s, "labelsArray")]
        names = list(self.numeric)
        for idx in indexers:
            for col_name, labels in zip(idx.getInputCols(), idx.labelsArray):
                names += [f"{col_name.removeprefix('_cat_')}={v[1:]}" for v in labels]
        return names


def median_and_scale_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float, float]]:
    """Per column (median, mean, scale) from training rows.

    The mean and population standard deviation are of the median-filled
    values, so they equal what the filled column would give. A zero or
    undefined deviation becomes a scale of 1.
    """
    meds = exact_medians(train, cols).first()
    filled = [F.coalesce(C.clean_double(c), F.lit(meds[c])).alias(c) for c in cols]
    t = train.select(*filled)
    agg = t.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = agg[f"s_{c}"]
        scale = 1.0 if sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)) else float(sd)
        mean = agg[f"m_{c}"]
        out[c] = (meds[c], 0.0 if mean is None else float(mean), scale)
    return out


def _prep_sql(stats: Mapping[str, tuple[float | None, float, float]], categorical: Sequence[str]) -> str:
    parts = []
    for c, (med, mean, scale) in stats.items():
        m = "CAST(NULL AS DOUBLE)" if med is None else repr(float(med))
        x = f"CASE WHEN isnan(CAST(`{c}` AS DOUBLE)) THEN NULL ELSE CAST(`{c}` AS DOUBLE) END"
        parts.append(f"(coalesce({x}, {m}, {mean!r}) - {mean!r}) / {scale!r} AS `_num_{c}`")
    for c in categorical:
        # a one-character prefix keeps empty strings (a distinct category) nameable in vector metadata
        parts.append(f"concat('=', coalesce(`{c}`, 'Unknown')) AS `_cat_{c}`")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def class_weight_column(train: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight``: 1 for negatives, negatives / positives for positives (1 with no positives)."""
    counts = train.agg(F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1"))
    w = F.when(F.col(label) == 1, F.when(F.col("_n1") > 0, F.col("_n0") / F.col("_n1")).otherwise(1.0)).otherwise(1.0)
    return train.crossJoin(F.broadcast(counts)).withColumn("weight", w.cast("double")).drop("_n0", "_n1")


def preprocessing(
    train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> list[SQLTransformer | StringIndexer | OneHotEncoder | VectorAssembler]:
    """Stages that impute and scale by the training rows, encode categories and assemble ``features``."""
    prep = SQLTransformer(statement=_prep_sql(median_and_scale_stats(train, numeric), categorical))
    indexer = StringIndexer(inputCols=[f"_cat_{c}" for c in categorical], outputCols=[f"_idx_{c}" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    # the indexer sends unseen values to index len(labels); dropping the last slot makes them all zeros
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in categorical], outputCols=[f"_oh_{c}" for c in categorical],
                            handleInvalid="error", dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_num_{c}" for c in numeric] + [f"_oh_{c}" for c in categorical],
                                outputCol="features", handleInvalid="keep")
    return [prep, indexer, encoder, assembler]


def fit_model(
    train: DataFrame,
    params: BoostParams | None = None,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    weighted: bool = True,
    threshold: float = 0.5,
    name: str = "gbt",
) -> FraudModel:
    """Fit preprocessing and boosted trees on training rows (``label`` column, 0/1)."""
    data = class_weight_column(train) if weighted else train.withColumn("weight", F.lit(1.0))
    prepared = Pipeline(stages=preprocessing(train, numeric, categorical)).fit(train)
    known = [len(labels) for labels in next(s for s in prepared.stages if hasattr(s, "labelsArray")).labelsArray]
    trees = fit_boosted_trees(
        prepared.transform(data), [f"_num_{c}" for c in numeric], [f"_idx_{c}" for c in categorical], known, params or BoostParams(),
    )
    return FraudModel(PipelineModel([*prepared.stages, trees]), threshold, list(numeric), list(categorical), name)


def score(model: FraudModel, inputs: DataFrame) -> DataFrame:
    """Inputs with ``fraud_probability`` added (positive-class probability)."""
    out = model.pipeline.transform(inputs)
    out = out.withColumn(SCORE, vector_to_array(F.col("probability"))[1])
    return out.select(*inputs.columns, SCORE)


def feature_importance(model: FraudModel, spark: SparkSession, k: int = 20) -> DataFrame:
    """Top ``k`` normalized importances with one-hot slots named ``column=category``; ties by name."""
    gbt = model.pipeline.stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    named = list(zip(model.feature_names(), [float(x) for x in imp], strict=True))
    df = spark.createDataFrame(named, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k).select(
        F.row_number().over(w).cast("int").alias("rank"), "feature", "importance"
    )


# ------------------------------------------------------------------ fitted statistics as tables


def standardize_stats(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: mean and population standard deviation (scale; 1 when 0) of non-null, non-NaN values."""
    g = train.agg(*[F.avg(C.clean_double(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(C.clean_double(c)).alias(f"s{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                 F.when((F.col(f"s{i}") == 0) | F.col(f"s{i}").isNull(), F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
        for i, c in enumerate(cols)
    ])
    return g.select(F.inline(rows))


def one_hot_vocabulary(train: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical column, its distinct training values (NULL as 'Unknown') in code-point order, with slots."""
    long = train.select(*[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "category"
    ).distinct()
    w = Window.partitionBy("column_name").orderBy("category")
    return long.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def class_weights(train: DataFrame) -> DataFrame:
    """Per-label weights in two modes: 'ratio' (n0 / n1 for fraud) and 'balanced' (n / (2 n_label))."""
    y = C.label()
    g = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"))
    rows = F.array(
        F.struct(F.lit("ratio").alias("mode"), F.lit(0).alias("label"), F.lit(1.0).alias("weight")),
        F.struct(F.lit("ratio").alias("mode"), F.lit(1).alias("label"),
                 F.when(F.col("n1") > 0, F.col("n0") / F.col("n1")).otherwise(F.lit(1.0)).alias("weight")),
        F.struct(F.lit("balanced").alias("mode"), F.lit(0).alias("label"),
                 F.when(F.col("n0") > 0, F.col("n") / (2.0 * F.col("n0"))).alias("weight")),
        F.struct(F.lit("balanced").alias("mode"), F.lit(1).alias("label"),
                 F.when(F.col("n1") > 0, F.col("n") / (2.0 * F.col("n1"))).alias("weight")),
    )
    return g.select(F.inline(rows))


# ------------------------------------------------------------------ splits and folds


def _seeded_rank(df: DataFrame, seed: int, group: str = "label") -> DataFrame:
    """Add ``_r``: 0-based rank within ``group`` in a seeded pseudo-random order, and ``_c``: group size.

    The order is a hash of (payment_id, seed), ties by payment_id, so it does
    not depend on partitioning; the ranks come from a bucketed running count.
    """
    d = df.withColumn("_h", F.xxhash64(F.col("payment_id"), F.lit(seed)))
    d = ordered_prefix(d, [("_h", True), ("payment_id", True)], {"_r": F.lit(1)}, group=[group], inclusive=False)
    sizes = d.groupBy(group).agg(F.count(F.lit(1)).alias("_c"))
    return d.join(F.broadcast(sizes), group).drop("_h")  # one row per label


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Per label, exactly ``ceil(test * count)`` payments to 'test', the rest to 'train'."""
    d = _seeded_rank(df.withColumn("label", C.label()), seed)
    n_test = F.ceil(F.col("_c") * F.lit(test))
    return d.withColumn("split", F.when(F.col("_r") < n_test, "test").otherwise("train")).drop("_r", "_c")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Per label, folds 0..k-1 dealt round-robin along a seeded order, so fold sizes differ by at most 1."""
    d = _seeded_rank(df.withColumn("label", C.label()), seed)
    return d.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_r", "_c")


def expanding_folds(df: DataFrame, k: int = 5) -> DataFrame:
    """Time-ordered expanding folds 1..k-1: train on ranks below ``i b``, test on the next block of ``b``.

    ``b = n // k``; the last fold's test runs to the final payment. Each
    payment is emitted once per fold that uses it.
    """
    d = df.withColumn("_us", C.micros(TS)).withColumn("_one", F.lit(1))
    d = ordered_prefix(d, [("_us", True), ("payment_id", True)], {"_r": F.col("_one")}, inclusive=False)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    d = d.crossJoin(F.broadcast(n)).withColumn("_b", F.floor(F.col("_n") / k).cast("bigint"))
    blk = F.when(F.col("_b") > 0, F.least(F.floor(F.col("_r") / F.col("_b")), F.lit(k - 1))).cast("int")
    d = d.withColumn("_blk", blk).where(F.col("_b") > 0)
    test = F.when((F.col("_blk") >= 1), F.array(F.struct(F.col("_blk").alias("fold"), F.lit("test").alias("role")))).otherwise(F.array())
    train_folds = F.when(
        F.col("_blk") + 1 <= k - 1,
        F.transform(F.sequence(F.col("_blk") + 1, F.lit(k - 1)), lambda i: F.struct(i.alias("fold"), F.lit("train").alias("role"))),
    ).otherwise(F.array())
    out = d.select("payment_id", F.explode(F.concat(train_folds, test)).alias("x"))
    return out.select(F.col("x.fold").cast("int").alias("fold"), "payment_id", "x.role")


def exact_time_quantiles(df: DataFrame, qs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles of payment time in microseconds, truncated to whole microseconds.

    The rows at positions ``floor(q (n - 1))`` and ``ceil(q (n - 1))`` of the
    time order are found by a bucketed running count, so no task sorts all
    payments; the result has one row per quantile.
    """
    d = df.select(C.micros(TS).alias("_us"), "payment_id")
    d = ordered_prefix(d, [("_us", True), ("payment_id", True)], {"_r": F.lit(1)}, inclusive=False)
    spark = df.sparkSession
    qdf = spark.createDataFrame([(i, float(q)) for i, q in enumerate(qs)], "i int, q double")
    n = df.agg(F.count(F.lit(1)).alias("n"))
    pos = qdf.crossJoin(n).select("i", "q", (F.col("q") * (F.col("n") - 1)).alias("pos"))
    pos = pos.withColumns({"lo": F.floor("pos").cast("bigint"), "hi": F.ceil("pos").cast("bigint")})
    want = pos.select("i", F.explode(F.array("lo", "hi")).alias("_r")).distinct()
    vals = d.join(F.broadcast(want), "_r").select("i", "_r", "_us")  # at most two rows per quantile
    j = pos.join(vals.withColumnRenamed("_r", "lo").withColumnRenamed("_us", "v_lo"), ["i", "lo"]).join(
        vals.withColumnRenamed("_r", "hi").withColumnRenamed("_us", "v_hi"), ["i", "hi"]
    )
    frac = F.col("pos") - F.col("lo")
    value = F.col("v_lo") + F.floor((F.col("v_hi") - F.col("v_lo")) * frac).cast("bigint")
    return j.select("i", "q", value.alias("us"))


def gapped_folds(df: DataFrame, k: int = 5, gap_us: int = C.MICROS_PER_DAY, horizon_us: int = 7 * C.MICROS_PER_DAY) -> DataFrame:
    """Time-series folds with a gap: train up to the ``(i + 1) / k`` time quantile, test on a later horizon.

    Fold ``i``: train ``time <= s_i``; test ``s_i + gap < time <= s_i + gap + horizon``.
    Folds with an empty test are left out. The ``k`` fold bounds are a
    broadcast table; each payment is matched to the folds that use it.
    """
    qs = exact_time_quantiles(df, [(i + 1) / k for i in range(k)])
    bounds = qs.select(F.col("i").alias("fold"), F.col("us").alias("s"))
    d = df.select("payment_id", C.micros(TS).alias("_us"))
    j = d.crossJoin(F.broadcast(bounds))  # k bound rows
    role = F.when(F.col("_us") <= F.col("s"), "train").when(
        (F.col("_us") > F.col("s") + gap_us) & (F.col("_us") <= F.col("s") + gap_us + horizon_us), "test"
    )
    r = j.withColumn("role", role).where(F.col("role").isNotNull())
    has_test = r.where(F.col("role") == "test").select("fold").distinct()
    return r.join(F.broadcast(has_test), "fold", "left_semi").select(F.col("fold").cast("int"), "payment_id", "role")
