"""Properties: partitioning independence, no look-ahead, exact split and fold sizes, money laws."""

import math

from pyspark.sql import functions as F

from payrisk.operators import features as FT
from payrisk.operators import model as MD
from payrisk.operators import scoring as SC
from payrisk.sources.tables import load_payments, load_scored_payments


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_results_ignore_partitioning(spark, data_root):
    p = load_payments(spark, f"{data_root}/sf0.001")
    cols = ["payment_id", "tx_count_1H", "tx_count_24H"]
    a = rows(FT.prior_velocity(p), cols)
    b = rows(FT.prior_velocity(p.repartition(7, "amount")), cols)
    assert a == b


def test_later_payments_never_change_backward_features(spark, data_root):
    p = load_payments(spark, f"{data_root}/sf0.001")
    cut = F.lit("2025-03-15 00:00:00").cast("timestamp_ntz")
    early = p.where(F.col("adjusted_pmt_created_at") < cut)
    cols = ["payment_id", "tx_count_1H", "tx_count_24H", "merchant_prior_fraud_rate"]
    whole = FT.expanding_fraud_rate(FT.prior_velocity(p)).where(F.col("adjusted_pmt_created_at") < cut)
    part = FT.expanding_fraud_rate(FT.prior_velocity(early))
    assert rows(whole, cols) == rows(part, cols)


def test_stratified_split_sizes_are_exact(spark, data_root):
    p = load_payments(spark, f"{data_root}/sf0.01")
    s = MD.stratified_split(p, 0.2, 42)
    for r in s.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert r["t"] == math.ceil(0.2 * r["n"])
    again = MD.stratified_split(p.repartition(3), 0.2, 42)
    assert rows(s, ["payment_id", "split"]) == rows(again, ["payment_id", "split"])


def test_folds_are_disjoint_and_balanced(spark, data_root):
    p = load_payments(spark, f"{data_root}/sf0.01")
    f = MD.stratified_folds(p, 5, 42)
    assert f.count() == f.select("payment_id").distinct().count() == p.count()
    for r in f.groupBy("label").agg(F.collect_list("fold").alias("x")).collect():
        sizes = [r["x"].count(i) for i in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_expanding_folds_train_before_test(spark, data_root):
    p = load_payments(spark, f"{data_root}/sf0.001")
    f = MD.expanding_folds(p, 5).join(p.select("payment_id", "adjusted_pmt_created_at"), "payment_id")
    g = f.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("adjusted_pmt_created_at"))).alias("tr"),
        F.min(F.when(F.col("role") == "test", F.col("adjusted_pmt_created_at"))).alias("te"),
    ).collect()
    assert sorted(r["fold"] for r in g) == [1, 2, 3, 4]
    assert all(r["tr"] <= r["te"] for r in g)


def test_prevented_plus_wrongly_flagged_is_flagged(spark, data_root):
    s = load_scored_payments(spark, f"{data_root}/sf0.01")
    m = SC.monetary_impact(s).first()
    assert m["prevented"] + m["wrongly_flagged"] == m["flagged"]


def test_approx_percentiles_within_rank_error(spark, data_root):
    from payrisk.operators import analytics as AN

    p = load_payments(spark, f"{data_root}/sf0.01")
    amounts = sorted(r[0] for r in p.where(F.col("amount").isNotNull()).select("amount").collect())
    n = len(amounts)
    for r in AN.approx_amount_percentiles(p).collect():
        rank = sum(1 for a in amounts if a <= r["amount"])
        assert abs(rank - r["percentile"] / 100 * n) <= 0.01 * n + 1


def test_approx_distinct_is_close_and_exact_when_small(spark, data_root):
    from payrisk.operators import analytics as AN

    p = load_payments(spark, f"{data_root}/sf0.01")
    exact = {r["merchant_name"]: r for r in p.where(F.col("merchant_name").isNotNull()).groupBy("merchant_name").agg(
        F.count_distinct("hashed_consumer_id").alias("c"), F.count_distinct("hashed_ip").alias("i")).collect()}
    for r in AN.approx_distinct_consumers(p).collect():
        e = exact[r["merchant_name"]]
        for got, want in ((r["consumers"], e["c"]), (r["ips"], e["i"])):
            if want < 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want
