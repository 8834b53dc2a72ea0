"""Cleaning and validation: category fills, exact median imputation, label fixing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.columns import clean_double, label
from payrisk.functions.ordering import exact_medians
from payrisk.sources.tables import DOUBLE_COLUMNS, REQUIRED_PAYMENT_COLUMNS

CATEGORY_COLUMNS = ("device", "version", "consumer_gender")
MEDIAN_COLUMNS = ("consumer_age", "consumer_phone_age", "merchant_account_age", "ltv")


def fill_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS, value: str = "Unknown") -> DataFrame:
    """NULL in each category column becomes ``value``; other text, empty strings included, stays."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def median_stats(df: DataFrame, cols: Sequence[str] = MEDIAN_COLUMNS) -> DataFrame:
    """One row with the exact, interpolated median of each column's non-null, non-NaN values."""
    return exact_medians(df, cols)


def impute_median(df: DataFrame, cols: Sequence[str] = MEDIAN_COLUMNS, stats: DataFrame | None = None) -> DataFrame:
    """NULL and NaN become the column's exact median (1, 2, 3, 4 and NULL give 2.5).

    ``stats`` is a one-row table of medians, by default computed from ``df``
    itself; pass training statistics to impute other rows the same way. The
    single statistics row is joined to every row as a broadcast.
    """
    stats = median_stats(df, cols) if stats is None else stats
    st = stats.select(*[F.col(c).alias(f"_med_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(st))
    filled = joined.withColumns({c: F.coalesce(clean_double(c), F.col(f"_med_{c}")) for c in cols})
    return filled.drop(*[f"_med_{c}" for c in cols])


def normalize_label(df: DataFrame, c: str = "fraud_flag") -> DataFrame:
    """A missing label becomes 0, as an integer."""
    return df.withColumn(c, label(c))


def clean_payments(payments: DataFrame) -> DataFrame:
    """One cleaned row per payment: categories filled, numeric medians imputed, labels fixed."""
    out = normalize_label(impute_median(fill_categories(payments)))
    return out.select(
        "payment_id",
        "adjusted_pmt_created_at",
        "adjusted_acc_created_at",
        "amount",
        "hashed_consumer_id",
        "merchant_name",
        "device",
        "version",
        "consumer_gender",
        "consumer_age",
        "consumer_phone_age",
        "merchant_account_age",
        "ltv",
        "fraud_flag",
    )


def null_report(df: DataFrame, required: Sequence[str] = REQUIRED_PAYMENT_COLUMNS) -> DataFrame:
    """Per required column: whether it exists, the row count and its NULL (or NaN) count.

    One pass over the table; the result has one row per required column.
    """
    present = [c for c in required if c in df.columns]
    dtypes = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(present):
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        aggs.append(F.count_if(cond).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    entries = []
    for c in required:
        if c in present:
            nulls = F.col(f"_n{present.index(c)}")
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"), nulls.alias("nulls")))
        else:
            entries.append(
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(False).alias("present"), F.lit(None).cast("bigint").alias("nulls")
                )
            )
    return counts.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        "column_name", "present", "rows", "nulls"
    )


class ValidationError(ValueError):
    """A table lacks required columns or, in strict mode, has NULLs in them."""


def validate_table(df: DataFrame, required: Sequence[str] = REQUIRED_PAYMENT_COLUMNS, strict: bool = False) -> DataFrame:
    """Fail, naming the columns, when a required column is missing (or, when strict, has NULLs).

    Missing columns are found from the schema alone; the NULL check runs the
    one-pass :func:`null_report` and brings back one small row per column.
    Returns the report.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValidationError(f"missing required columns: {', '.join(missing)}")
    report = null_report(df, required)
    if strict:
        bad = [r["column_name"] for r in report.where(F.col("nulls") > 0).select("column_name").collect()]
        if bad:
            raise ValidationError(f"required columns with nulls: {', '.join(sorted(bad))}")
    return report


__all__ = [
    "CATEGORY_COLUMNS",
    "MEDIAN_COLUMNS",
    "DOUBLE_COLUMNS",
    "fill_categories",
    "median_stats",
    "impute_median",
    "normalize_label",
    "clean_payments",
    "null_report",
    "validate_table",
    "ValidationError",
]
