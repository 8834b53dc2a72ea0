"""How columns move together, and how their distributions move over time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions import columns as C
from payrisk.functions.ordering import magnitude_slice, ordered_prefix

_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns over the rows where both are known.

    One row ``(column_a, column_b, payments, correlation)`` for each pair, each column with itself
    included; ``payments`` counts the rows behind it. The correlation is null below two rows and
    where either column is constant in them. NaN counts as null. Each task reduces its rows
    to one small matrix for each sum, and only these are shuffled.
    """
    cols = list(cols)
    # Sums are taken around each column's mean, since sums of squares of large values lose digits.
    means = df.agg(*[F.avg(C.clean_double(c)).alias(c) for c in cols]).first()
    centre = np.array([means[c] or 0.0 for c in cols])
    a, b = (i.ravel().astype(np.int32) for i in np.indices((len(cols), len(cols))))

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {name: np.zeros((len(cols), len(cols))) for name in _SUMS}
        low, high = (np.full((len(cols), len(cols)), edge) for edge in (np.inf, -np.inf))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            known = ~np.isnan(x)
            one, value = known.astype(float), np.where(known, x - centre, 0.0)
            for name, part in zip(_SUMS, (one.T @ one, value.T @ one, one.T @ value, (value**2).T @ one, one.T @ value**2, value.T @ value), strict=True):
                total[name] += part
            for i in range(len(cols)):
                own = x[known[:, i]]
                if len(own):
                    low[:, i] = np.fmin(low[:, i], np.fmin.reduce(own))
                    high[:, i] = np.fmax(high[:, i], np.fmax.reduce(own))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *[pa.array(total[n].ravel()) for n in _SUMS], pa.array(low.ravel()), pa.array(high.ravel())], names=["a", "b", *_SUMS, "low", "high"])

    parts = df.select(*[C.clean_double(c).alias(c) for c in cols]).mapInArrow(reduce, "a int, b int, n double, x double, y double, xx double, yy double, xy double, low double, high double")
    sums = parts.groupBy("a", "b").agg(*[F.sum(n).alias(n) for n in _SUMS], F.min("low").alias("low"), F.max("high").alias("high"))
    # `low` and `high` are those of column a where b is known; the mirrored pair has those of b.
    other = sums.select(F.col("b").alias("a"), F.col("a").alias("b"), (F.col("low") < F.col("high")).alias("varies"))
    both = sums.join(other, ["a", "b"])
    n = F.col("n")
    spread = lambda square, one, two: F.col(square) - F.col(one) * F.col(two) / n
    value = spread("xy", "x", "y") / F.sqrt(spread("xx", "x", "x") * spread("yy", "y", "y"))
    value = F.when(F.col("varies") & (F.col("low") < F.col("high")), F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))))
    names = F.array(*[F.lit(c) for c in cols])
    return both.select(F.get(names, F.col("a")).alias("column_a"), F.get(names, F.col("b")).alias("column_b"), n.cast("bigint").alias("payments"), value.alias("correlation"))


def _distances(counts: DataFrame) -> DataFrame:
    """Largest gap between the running shares of each (feature, day) and the feature's baseline.

    ``counts`` are rows ``(feature, value, day, n)``, with a null day for the baseline. The running
    baseline count is taken once over all values; a day's share only steps at its own values, so the
    gap is largest at one of them or just before it.
    """
    base = F.when(F.col("day").isNull(), F.col("n"))
    # Counts of equal values are put together first: their order among each other must not matter.
    values = counts.groupBy("feature", "value").agg(F.sum(base).alias("base"), F.collect_list(F.when(F.col("day").isNotNull(), F.struct("day", "n"))).alias("days"))
    values = ordered_prefix(values, [("value", True)], {"below": F.col("base")}, group=["feature"], inclusive=False, slices=magnitude_slice("value"), totals=True)
    days = values.select("feature", "value", "below", "below_total", F.coalesce("base", F.lit(0)).alias("base"), F.inline("days"))
    days = ordered_prefix(days, [("value", True)], {"before": F.col("n")}, group=["feature", "day"], inclusive=False, slices=magnitude_slice("value"), totals=True)
    at = F.try_divide(F.col("below") + F.col("base"), "below_total") - (F.col("before") + F.col("n")) / F.col("before_total")
    just_below = F.try_divide("below", "below_total") - F.col("before") / F.col("before_total")
    return days.groupBy("feature", "day").agg(F.max(F.greatest(F.abs(at), F.abs(just_below))).alias("drift"))


def _share_gaps(counts: DataFrame) -> DataFrame:
    """Half the summed differences between each (feature, day)'s shares of values and the baseline's."""
    totals = counts.groupBy("feature", "day").agg(F.sum("n").alias("total"))
    base = counts.where("day is null").select("feature", "value", F.col("n").alias("base"))
    base = base.join(F.broadcast(totals.where("day is null").select("feature", F.col("total").alias("base_total"))), "feature")
    shares = counts.where("day is not null").join(F.broadcast(totals), ["feature", "day"])  # one row for each feature and day
    shares = shares.join(base, ["feature", "value"], "left")
    own, known = F.col("n") / F.col("total"), F.coalesce(F.col("base") / F.col("base_total"), F.lit(0.0))
    # Both sides add up to 1, so the excess of one is the lack of the other.
    gaps = shares.groupBy("feature", "day").agg(F.sum(F.greatest(own - known, F.lit(0.0))).alias("drift"))
    held = totals.where("day is null").select("feature").distinct()
    return gaps.join(F.broadcast(held), "feature").withColumn("drift", F.least("drift", F.lit(1.0)))


def distribution_drift(df: DataFrame, day: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Per day and feature: the share of nulls, and how far the other values are from the baseline's.

    Rows with a null ``day`` are the baseline. For numbers the drift is the largest difference
    between the two shares of values up to any point, for texts half the summed differences of the
    values' shares. It lies between 0 (equal distributions) and 1, and is null when
    either side has no values. NaN counts as null.
    """

    def counted(cols: Sequence[str], kind: str) -> DataFrame:
        plain = [(C.clean_double(c) if kind == "double" else F.col(c).cast(kind)).alias(c) for c in cols]
        long = df.select(F.col(day).alias("day"), *plain).unpivot("day", list(cols), "feature", "value")
        return long.groupBy("feature", "day", "value").agg(F.count("*").alias("n"))

    found = []
    for counts, drift in ((counted(numbers, "double"), _distances), (counted(texts, "string"), _share_gaps)):
        nulls = counts.where("day is not null").groupBy("feature", "day").agg((F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("null_share"))
        found.append(nulls.join(drift(counts.where("value is not null")), ["feature", "day"], "left"))
    return found[0].unionByName(found[1]).select("day", "feature", "null_share", "drift")
