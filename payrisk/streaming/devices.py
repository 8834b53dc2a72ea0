"""Live risk of the device behind each arriving payment.

Two things are kept between micro-batches. Of each physical device (its fingerprint), keyed state holds
the payments of the last hours, and a timer drops them when they are too old to count, so the
state levels off. Per device kind only two totals are kept; kinds are few and may hold most
payments, so a batch's payments are counted in parallel and added to the totals once.

"Earlier" means earlier by (``received_at``, ``payment_id``): what is known when a payment
arrives. The stream has to deliver payments in that order from batch to batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from payrisk.functions import columns as C
from payrisk.functions.columns import MICROS_PER_HOUR
from payrisk.functions.ordering import keyed_prefix
from payrisk.sources.tables import read_or_none
from payrisk.streaming.jobs import event_time

_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNTED = "payment_id long, us long, device string, label int, fingerprint_1h long"


def keyed_state_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster whose streams can keep keyed state with timers."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKS)
    return session


def payment_fingerprints(events: DataFrame) -> DataFrame:
    """``(payment_id, fingerprint)``: the device of each payment's first checkout event."""
    first = F.min_by("device_fingerprint", F.struct("event_at", "event_id"))
    return events.where("payment_id is not null").groupBy("payment_id").agg(first.alias("fingerprint"))


class _RecentPayments(StatefulProcessor):
    """Counts each device's payments in the hour before a new one, and passes each payment on once.

    The state of one key holds the recent payments of all devices with that hash.
    """

    def __init__(self, width_us: int, keep_us: int):
        self.width_us, self.keep_us = width_us, keep_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getListState("recent", "fingerprint string, us long, payment_id long")

    def _keep(self, rows: list[tuple[str | None, int, int]], since: int) -> None:
        rows = [r for r in rows if r[1] > since]
        if rows:
            self.recent.put(rows)
        else:
            self.recent.clear()

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        held = [(f, int(us), int(i)) for f, us, i in self.recent.get()]
        seen, times, out = {i for _, _, i in held}, defaultdict(list), []
        for fingerprint, us, _ in sorted(held, key=lambda r: r[1:]):
            times[fingerprint].append(us)
        new = pd.concat(list(rows)).dropna(subset=["payment_id"]).sort_values(["us", "payment_id"])
        for row in new.itertuples():
            us, payment = int(row.us), int(row.payment_id)
            if payment in seen:
                continue
            seen.add(payment)
            fingerprint = row.fingerprint if isinstance(row.fingerprint, str) else None
            own = times[fingerprint]
            out.append((payment, us, row.device, row.label, 0 if fingerprint is None else len(own) - bisect_left(own, us - self.width_us)))
            own.append(us)
            held.append((fingerprint, us, payment))
        if out:
            last = max(us for _, us, _ in held)
            self._keep(held, last - self.keep_us)
            self.handle.registerTimer((last + self.keep_us) // 1000 + 1)
        yield pd.DataFrame(out, columns=["payment_id", "us", "device", "label", "fingerprint_1h"])

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[pd.DataFrame]:
        self._keep(list(self.recent.get()), 1000 * expiredTimerInfo.getExpiryTimeInMs() - self.keep_us)
        return iter([])

    def close(self) -> None:
        pass


def fingerprint_velocity(
    payments: DataFrame, fingerprints: DataFrame, width_us: int = MICROS_PER_HOUR, keep_us: int = 6 * MICROS_PER_HOUR, groups: int = 256,
) -> DataFrame:
    """Each streamed payment once, with the number of its device's payments in the ``width_us`` before it.

    Copies of a payment are dropped within ``keep_us``, which also is how long an idle device stays in
    the state. A payment without a fingerprint counts 0. Rows without ``payment_id`` only move the
    watermark. Devices share ``groups`` entries of the state by hash, so that a batch reads and
    writes no more entries than that; use a few for each core of the cluster.
    """
    d = payments.withColumn("arrived", event_time("received_at")).withWatermark("arrived", "1 hour")
    d = d.join(fingerprints, "payment_id", "left")
    key = F.pmod(F.xxhash64(F.coalesce("fingerprint", F.col("payment_id").cast("string"))), F.lit(groups))
    d = d.select(key.alias("key"), "payment_id", "fingerprint", C.micros("received_at").alias("us"), F.coalesce("device", F.lit("Unknown")).alias("device"), C.label().alias("label"), "arrived")
    return d.groupBy("key").transformWithStateInPandas(_RecentPayments(width_us, max(width_us, keep_us)), _COUNTED, "append", "eventTime")


class DeviceRisk:
    """Batch handler that adds each payment's ``device_risk``, the fraud rate of its device kind so far.

    Every batch writes its rows and the new totals to folders of its own number, so a batch that
    is run again after a stop replaces what it left behind.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.persist()
        before = read_or_none(spark, f"{self.root}/totals/epoch={epoch - 1}")
        if before is None:
            before = spark.createDataFrame([], "device string, n long, frauds long")
        counted = keyed_prefix(rows, "device", "us", "payment_id", {"_n": F.lit(1), "_s": F.col("label")}, block_us=MICROS_PER_HOUR)
        found = counted.join(before, "device", "left")
        n, frauds = (F.col(own) + F.coalesce(F.col(old), F.lit(0)) for own, old in (("_n", "n"), ("_s", "frauds")))
        found.select("payment_id", F.try_divide(frauds, n).alias("device_risk"), "fingerprint_1h").write.mode("overwrite").parquet(f"{self.root}/output/epoch={epoch}")
        own = rows.groupBy("device").agg(F.count("*").alias("n"), F.sum("label").alias("frauds"))
        totals = before.unionByName(own).groupBy("device").agg(F.sum("n").alias("n"), F.sum("frauds").alias("frauds"))
        totals.write.mode("overwrite").parquet(f"{self.root}/totals/epoch={epoch}")
        rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """One row ``(payment_id, device_risk, fingerprint_1h)`` for each payment so far."""
        return spark.read.parquet(f"{self.root}/output").drop("epoch")
