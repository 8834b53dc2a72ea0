"""Typed readers for the payment tables and the small reference tables.

Readers select columns by name and cast them to a declared schema, so a file
with extra or reordered columns reads the same. Payments are delivered with
exact copies; :func:`distinct_payments` keeps one row per ``payment_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import clean_double

PAYMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("payment_id", T.LongType()),
    ("adjusted_pmt_created_at", T.TimestampNTZType()),
    ("adjusted_acc_created_at", T.TimestampNTZType()),
    ("amount", T.LongType()),
    ("hashed_consumer_id", T.StringType()),
    ("hashed_ip", T.StringType()),
    ("hashed_consumer_email", T.StringType()),
    ("hashed_buyer_email", T.StringType()),
    ("hashed_consumer_phone", T.StringType()),
    ("hashed_buyer_phone", T.StringType()),
    ("merchant_name", T.StringType()),
    ("device", T.StringType()),
    ("version", T.StringType()),
    ("consumer_gender", T.StringType()),
    ("consumer_age", T.DoubleType()),
    ("consumer_phone_age", T.DoubleType()),
    ("merchant_account_age", T.DoubleType()),
    ("ltv", T.DoubleType()),
    ("fraud_flag", T.IntegerType()),
]
RECEIVED_AT = ("received_at", T.TimestampNTZType())

PAYMENTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAYMENT_COLUMNS + [RECEIVED_AT]])
REQUIRED_PAYMENT_COLUMNS = [n for n, _ in PAYMENT_COLUMNS]
DOUBLE_COLUMNS = [n for n, t in PAYMENT_COLUMNS if isinstance(t, T.DoubleType)]

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("fraud_probability", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None if nothing is there; any other storage error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select the schema's columns by name, cast to their types; NaN doubles become NULL unless told otherwise.

    A column missing from the input is an error naming it.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    out: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if nan_as_null and isinstance(f.dataType, T.DoubleType):
            c = clean_double(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_payments(
    spark: SparkSession, path: str, fmt: str = "parquet", with_received: bool = True, nan_as_null: bool = True,
) -> DataFrame:
    """Scan a payments file or folder (Parquet or CSV with a header) into the declared schema."""
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    keep_received = with_received and "received_at" in raw.columns
    fields = PAYMENTS_SCHEMA.fields if keep_received else PAYMENTS_SCHEMA.fields[:-1]
    return conform(raw, T.StructType(fields), nan_as_null)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``: repeated deliveries are exact copies.

    This is one shuffle keyed by ``payment_id``, a key with no skew; later joins
    on ``payment_id`` (scores) reuse its partitioning.
    """
    return payments.dropDuplicates(["payment_id"])


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct, typed payments of a data folder."""
    return distinct_payments(read_payments(spark, table_path(data_dir, "payments")))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), SCORES_SCHEMA)


def current_scores(scores: DataFrame) -> DataFrame:
    """The one score that counts per payment: the latest non-null score.

    Ties on ``scored_at`` go to the larger ``model_version``. Copies of a score
    row are harmless here, since they carry the same values.
    """
    pick = F.max_by(
        F.struct("model_version", "scored_at", "fraud_probability"),
        F.struct("scored_at", "model_version"),
    )
    return (
        scores.where(F.col("fraud_probability").isNotNull())
        .groupBy("payment_id")
        .agg(pick.alias("s"))
        .select("payment_id", "s.model_version", "s.scored_at", "s.fraud_probability")
    )


def load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_scores(read_scores(spark, table_path(data_dir, "payment_scores")))


def scored_payments(payments: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Distinct payments joined with their current score (``fraud_probability``).

    Both sides are keyed by ``payment_id``, so the join is a sort-merge join
    on partitions the de-duplication and the score pick already produced.
    """
    cur = scores.select("payment_id", "fraud_probability")
    return payments.join(cur, "payment_id", how)


def load_scored_payments(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    return scored_payments(load_payments(spark, data_dir), load_current_scores(spark, data_dir), how)


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring thresholds: ``(setting_id, section, name, value, unit)``; a fixed, small table."""
    return spark.read.parquet(table_path(data_dir, "alert_settings")).select(
        F.col("setting_id").cast("bigint"),
        F.col("section").cast("string"),
        F.col("name").cast("string"),
        F.col("value").cast("double"),
        F.col("unit").cast("string"),
    )


def setting_values(settings: DataFrame, section: str) -> dict[str, float]:
    """The settings of one section as a dict.

    The settings table has a fixed size (a few dozen rows), so bringing one
    section to the Spark driver to parameterize a plan is bounded.
    """
    rows = settings.where(F.col("section") == section).select("name", "value").collect()
    return {r["name"]: float(r["value"]) for r in rows}


def read_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant registrations ``(merchant_id, merchant_name, category, risk_tier, onboarded_at)``; fixed size."""
    return spark.read.parquet(table_path(data_dir, "merchants")).select(
        F.col("merchant_id").cast("bigint"),
        F.col("merchant_name").cast("string"),
        F.col("category").cast("string"),
        F.col("risk_tier").cast("string"),
        F.col("onboarded_at").cast("timestamp_ntz"),
    )
