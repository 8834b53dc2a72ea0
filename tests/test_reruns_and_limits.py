"""Limits without a tier, negative amounts in running sums, and storage errors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payrisk.functions.ordering import keyed_prefix, ordered_prefix
from payrisk.operators import rules
from payrisk.sources.tables import read_or_none

DAY = 86_400_000_000


def test_running_sums_of_negative_values(spark):
    rows = [(1, 0, 100), (2, 1, -50), (3, DAY, 7), (4, 2 * DAY, 1)]
    df = spark.createDataFrame(rows, "id long, us long, v long").withColumn("k", F.lit("a"))
    keyed = {r.id: r.s for r in keyed_prefix(df, "k", "us", "id", {"s": F.col("v")}).collect()}
    assert keyed == {1: 0, 2: 100, 3: 50, 4: 57}
    ordered = {r.id: r.s for r in ordered_prefix(df, [("us", True), ("id", True)], {"s": F.col("v")}, buckets=3).collect()}
    assert ordered == {1: 100, 2: 50, 3: 57, 4: 58}


def test_latest_registration_without_a_tier_has_no_limits(spark):
    at = lambda day: dt.datetime(2025, 3, day)
    payments = spark.createDataFrame([(1, at(2), 500, "shop"), (2, at(9), 500, "Shop ")], "payment_id long, adjusted_pmt_created_at timestamp_ntz, amount long, merchant_name string")
    merchants = spark.createDataFrame([(1, "Shop", "high", at(1)), (2, "Shop", None, at(5))], "merchant_id long, merchant_name string, risk_tier string, onboarded_at timestamp_ntz")
    settings = spark.createDataFrame([("tier_high", "single_limit", 100.0), ("tier_high", "daily_limit", 200.0)], "section string, name string, value double")
    found = rules.merchant_limits(payments, merchants, settings).collect()
    assert {(r.rule, r.payment_date.day) for r in found} == {("single", 2), ("daily", 2)}


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_or_none(spark, f"{tmp_path}/none") is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "x.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception):
        read_or_none(spark, f"{tmp_path}/bad").count()
