"""Aggregate expressions: distribution summaries and safe correlation.

Exact quartiles use Spark's ``percentile`` aggregate (linear interpolation at
position ``q (n - 1)``). It keeps a count per distinct value, which is cheap
for amounts, ages and per-key counts; operators that face one distinct value
per row use ``percentile_approx`` or the order-statistic helpers instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions.columns import col

DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_aggs(value: str | Column, count_name: str = "count") -> list[Column]:
    """count, mean, sample std, min, interpolated quartiles and max of the non-null values.

    Statistics are NULL when there are no values; ``std`` is NULL under two values.
    """
    v = col(value).cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.count(v).alias(count_name),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def split_quartiles(df, count_name: str = "count"):
    """Expand the quartile array produced by :func:`describe_aggs` into columns."""
    keep = [c for c in df.columns if c not in ("_q",)]
    out = []
    for c in keep:
        if c == "max":
            out += [
                F.col("_q")[0].alias("p25"),
                F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"),
            ]
        out.append(F.col(c))
    return df.select(*out)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL when either is constant.

    ``corr`` itself divides by zero on a constant column, which ANSI mode turns
    into an error; the regression moments give the same value without that.
    """
    xc, yc = col(x).cast("double"), col(y).cast("double")
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
