"""Live velocity and decisions, fed batch by batch with payments made up for the tests."""
from rows import payments

from payrisk.session import held


def batches(spark):
    base = dict(hashed_consumer_id="c1", hashed_ip="ip1", adjusted_acc_created_at="2024-01-01 00:00:00")
    pay = lambda i, t, amount: dict(base, payment_id=i, adjusted_pmt_created_at=t, amount=amount)
    first = [pay(1, "2025-03-01 10:00:00", 100), pay(2, "2025-03-01 10:10:00", 300), pay(3, "2025-03-01 10:20:00", 500)]
    later = [pay(4, "2025-03-06 10:00:00", 700)]
    return [payments(spark, rows) for rows in (first, later, first[2:])]


def test_a_batch_is_held_in_one_partition_for_each_core(spark, scratch):
    many = batches(spark)[0].repartition(50)
    kept = held(many)
    assert kept.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert kept.count() == 3
    kept.unpersist()
