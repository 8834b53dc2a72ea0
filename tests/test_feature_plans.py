"""Model inputs compute the payments and their windows once (all payments made up for the tests)."""

from rows import one_consumer, payments

from payrisk.functions.ordering import previous_rows
from payrisk.operators import features as FT
from payrisk.plans import features as jobs


def test_model_inputs_compute_features_once(spark, scratch):
    one_consumer(spark).write.parquet(f"{scratch}/payments.parquet")
    found = jobs.model_inputs(spark, scratch)
    # Medians and rows both come from the stored features, not from the payments again.
    assert found.inputFiles() and not any("payments.parquet" in f for f in found.inputFiles())
    assert {r.payment_id: (r.tx_count_1H, r.amount_rolling_mean) for r in found.collect()}[5] == (0, 20000 / 3)


def test_feature_table_computes_each_window_step_once(spark):
    plan = FT.feature_table(one_consumer(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1  # the context rows of the velocity counts


def test_previous_rows_of_null_keys_are_empty(spark):
    rows = [dict(payment_id=i, adjusted_pmt_created_at="2025-03-01 00:00:00", hashed_consumer_id=c, amount=i) for i, c in enumerate([None, None, "c", "c"])]
    found = previous_rows(FT.with_us(payments(spark, rows)), "hashed_consumer_id", "_us", "payment_id", ["amount"], 2)
    assert {r.payment_id: [p.amount for p in r._prev] for r in found.collect()} == {0: [], 1: [], 2: [], 3: [2]}


def test_correlation_matrix_takes_medians_from_the_payments(spark, scratch, monkeypatch):
    one_consumer(spark).write.parquet(f"{scratch}/payments.parquet")
    read, medians = [], jobs.CL.median_stats
    monkeypatch.setattr(jobs.CL, "median_stats", lambda df, cols: read.append(df.columns) or medians(df, cols))
    assert jobs.correlation_matrix(spark, scratch).count() == 400
    assert read and not any("tx_count_1H" in columns for columns in read)
