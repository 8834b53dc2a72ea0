"""Model pipeline: ranking on a planted signal, save/load equality, unseen categories."""

import random

from pyspark.sql import functions as F

from payrisk.operators import evaluation as EV
from payrisk.operators import model as MD


def planted(spark, n=600, seed=7):
    """Rows with a planted fraud signal (made up for the test)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.1 else 0
        x = rnd.gauss(2.0 if y else 0.0, 1.0)
        rows.append((i, y, x, rnd.gauss(0, 1), "ios" if rnd.random() < 0.5 else "web"))
    return spark.createDataFrame(rows, "payment_id long, label int, x double, noise double, device string")


def test_model_ranks_planted_signal_and_survives_save(spark, scratch):
    df = planted(spark)
    model = MD.fit_model(df, MD.BoostParams(rounds=10, max_depth=3, learning_rate=0.3), numeric=["x", "noise"], categorical=["device"])
    s = MD.score(model, df).withColumn("fraud_flag", F.col("label"))
    assert EV.roc_auc(s).first()[0] > 0.8
    model.save(f"{scratch}/m")
    again = MD.score(MD.FraudModel.load(f"{scratch}/m"), df)
    a = {r["payment_id"]: r["fraud_probability"] for r in s.collect()}
    b = {r["payment_id"]: r["fraud_probability"] for r in again.collect()}
    assert a == b
    names = model.feature_names()
    assert names[:2] == ["x", "noise"] and names[2:] == ["device=ios", "device=web"]


def test_unseen_category_encodes_as_zeros(spark):
    df = spark.createDataFrame([(0, 0, 1.0, "a"), (1, 1, 2.0, "b")], "payment_id long, label int, x double, device string")
    model = MD.fit_model(df, MD.BoostParams(rounds=2, max_depth=2), numeric=["x"], categorical=["device"])
    z = spark.createDataFrame([(2, 0, 1.0, "z")], "payment_id long, label int, x double, device string")
    out = model.pipeline.transform(z).select("_oh_device").first()[0]
    assert out.toArray().tolist() == [0.0, 0.0]


def test_scheduled_scores_do_not_depend_on_range_boundaries(spark, data_root):
    from payrisk.plans import models as model_jobs
    from payrisk.sources.tables import load_payments

    d = f"{data_root}/sf0.001"
    table = model_jobs.model_table(load_payments(spark, d))
    train = table.where(F.col("adjusted_pmt_created_at") < F.lit("2025-03-15").cast("timestamp_ntz"))
    model = MD.fit_model(train, MD.BoostParams(rounds=5, max_depth=3, learning_rate=0.3))
    whole = model_jobs.score_range(spark, d, model, "2025-03-20 00:00:00", "2025-04-05 00:00:00")
    a = model_jobs.score_range(spark, d, model, "2025-03-20 00:00:00", "2025-03-25 12:00:00")
    b = model_jobs.score_range(spark, d, model, "2025-03-25 12:00:00", "2025-04-05 00:00:00")
    one = {r["payment_id"]: r["fraud_probability"] for r in whole.collect()}
    two = {r["payment_id"]: r["fraud_probability"] for r in a.unionByName(b).collect()}
    assert one and one == two


def test_feature_statistics_come_from_training_rows_and_are_saved(spark, data_root, scratch):
    from payrisk.operators import features as FT
    from payrisk.plans import models as model_jobs
    from payrisk.sources.tables import load_payments

    payments = load_payments(spark, f"{data_root}/sf0.001")
    table, stats = model_jobs.fitted_table(payments, model_jobs.CUTOFF)
    early = payments.where(F.col(FT.TS) < F.lit("2025-03-15").cast("timestamp_ntz"))
    assert abs(stats.amount_mean - early.agg(F.avg("amount")).first()[0]) < 1e-6
    model = MD.fit_model(table.where(F.col(FT.TS) < F.lit("2025-03-15").cast("timestamp_ntz")), MD.BoostParams(rounds=2, max_depth=2))
    model.stats = stats
    model.save(f"{scratch}/m")
    assert MD.FraudModel.load(f"{scratch}/m").stats == stats
    # the features of a payment do not depend on the later payments scored with it
    part = model_jobs.model_table(early, stats)
    assert part.exceptAll(table.select(part.columns)).count() == 0
