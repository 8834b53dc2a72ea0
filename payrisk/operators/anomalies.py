"""How unusual a payment is, learned without any fraud label.

For every numeric input the model holds how much of the known payments lie at or beyond a value, on
whichever side is rarer; for every category, its share. The rarities (negative logarithms of
these shares) of all inputs are averaged. All known payments count, in one pass of mergeable
quantile sketches and one of category counts, and scoring needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.ordering import ordered_prefix
from payrisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, FeatureStats

#: Shares at which an input's values are cut: even steps, and finer ones towards both ends.
SHARES = sorted({i / 100 for i in range(1, 100)} | {s for k in range(7, 15) for s in (2.0**-k, 1 - 2.0**-k)})
#: Categories with a smaller share are all as rare as this, so a column holds at most 1,000 of them.
RAREST = 0.001


@dataclass
class AnomalyModel:
    """Cuts and rarities of the numeric inputs, rarities of the categories, the score limit and the feature statistics."""

    cuts: dict[str, list[float]]
    rarities: dict[str, list[float]]
    medians: dict[str, float]
    categories: dict[str, dict[str, float]]
    limit: float | None = None
    stats: FeatureStats | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one row below a new path."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> AnomalyModel:
        held = json.loads(spark.read.parquet(path).first()["model"])
        return AnomalyModel(**{**held, "stats": held["stats"] and FeatureStats(**held["stats"])})


def _tails(found: Sequence[float]) -> tuple[list[float], list[float]]:
    """Distinct cuts, and the rarity of values below the first cut and from each cut on."""
    upto = dict(zip(found, SHARES, strict=True))  # of equal cuts, the largest share counts
    before, least = [0.0, *upto.values()], SHARES[0]
    shares = [least, *(min(at, 1 - earlier) for at, earlier in zip(upto.values(), before[:-1], strict=True))]
    return list(upto), [-math.log(max(s, least)) for s in shares]


def fit_anomalies(known: DataFrame, stats: FeatureStats | None = None) -> AnomalyModel:
    """Learn from all given payments (the 23 model inputs); inputs without any value are left out."""
    shares = ", ".join(f"{s!r}D" for s in SHARES)
    quantiles = known.agg(*[F.expr(f"percentile_approx({c}, array({shares}), 100000)").alias(c) for c in NUMERIC_FEATURES]).first()
    found = {c: _tails(quantiles[c]) for c in NUMERIC_FEATURES if quantiles[c]}
    total = known.count()
    counts = known.select(*CATEGORICAL_FEATURES).unpivot([], list(CATEGORICAL_FEATURES), "input", "value").groupBy("input", "value").count()
    categories: dict[str, dict[str, float]] = {c: {} for c in CATEGORICAL_FEATURES}
    for name, value, count in counts.where(F.col("count") >= RAREST * total).collect():
        categories[name][value] = -math.log(count / total)
    medians = {c: quantiles[c][SHARES.index(0.5)] for c in found}
    return AnomalyModel({c: f[0] for c, f in found.items()}, {c: f[1] for c, f in found.items()}, medians, categories, stats=stats)


def anomaly_scores(model: AnomalyModel, rows: DataFrame) -> DataFrame:
    """Rows with ``anomaly_score`` in [0, 1), higher for more unusual payments.

    A missing number counts as the median, a category never or hardly seen as the rarest.
    """
    names = list(model.cuts)
    d = rows.withColumns({f"_x_{c}": F.coalesce(F.col(c), F.lit(model.medians[c])) for c in names})
    if names:
        splits = [[-math.inf, *model.cuts[c], math.inf] for c in names]
        d = Bucketizer(splitsArray=splits, inputCols=[f"_x_{c}" for c in names], outputCols=[f"_b_{c}" for c in names]).transform(d)
    rarity = [F.get(F.expr(f"array({', '.join(f'{r!r}D' for r in model.rarities[c])})"), F.col(f"_b_{c}").cast("int")) for c in names]
    for name, known in model.categories.items():
        table = rows.sparkSession.createDataFrame(list(known.items()), f"{name} string, _r_{name} double")
        d = d.join(F.broadcast(table), name, "left")  # at most 1 / RAREST rows
        rarity.append(F.coalesce(f"_r_{name}", F.lit(-math.log(RAREST))))
    mean = sum(rarity[1:], rarity[0]) / len(rarity)
    return d.select(*[F.col(c) for c in rows.columns], (mean / (1 + mean)).alias("anomaly_score"))


def score_limit(scores: DataFrame, share: float) -> float | None:
    """The smallest score that at least ``share`` of all rows don't exceed, exactly; None without rows."""
    wanted = math.ceil(share * scores.count())
    ranked = ordered_prefix(scores.select("anomaly_score", "payment_id"), [("anomaly_score", True), ("payment_id", True)], {"_rank": F.lit(1)})
    row = ranked.where(F.col("_rank") == max(wanted, 1)).first()
    return row and row["anomaly_score"]
