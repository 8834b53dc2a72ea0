"""Small payment tables built inside the tests (all values made up for the tests)."""

import datetime as dt

from payrisk.sources.tables import PAYMENTS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def payments(spark, rows: list[dict]):
    names = [f.name for f in PAYMENTS_SCHEMA.fields]
    data = []
    for r in rows:
        r = dict(r)
        for k in ("adjusted_pmt_created_at", "adjusted_acc_created_at", "received_at"):
            if isinstance(r.get(k), str):
                r[k] = ts(r[k])
        r.setdefault("received_at", r.get("adjusted_pmt_created_at"))
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, PAYMENTS_SCHEMA)


def one_consumer(spark):
    """One consumer's five payments on one day, two at the same instant."""
    base = dict(hashed_consumer_id="c1", adjusted_acc_created_at="2021-04-01 00:00:00", hashed_ip="ip1")
    rows = [
        (1, "2021-04-26 00:00:00", 1000),
        (2, "2021-04-26 00:30:00", 5000),
        (3, "2021-04-26 01:00:00", 5000),
        (4, "2021-04-26 01:00:00", 10000),
        (5, "2021-04-26 05:00:00", 12000),
    ]
    return payments(spark, [dict(base, payment_id=i, adjusted_pmt_created_at=t, amount=a) for i, t, a in rows])


def scored(spark, pairs):
    """Payments with (score, label) pairs and amounts of 100 each."""
    rows = [
        dict(payment_id=i + 1, adjusted_pmt_created_at="2021-04-26 00:00:00", amount=100, fraud_flag=y)
        for i, (_, y) in enumerate(pairs)
    ]
    df = payments(spark, rows)
    scores = spark.createDataFrame([(i + 1, float(s)) for i, (s, _) in enumerate(pairs)], "payment_id long, fraud_probability double")
    return df.join(scores, "payment_id")
