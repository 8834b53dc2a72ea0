"""SMOTE oversampling of the minority class (Chawla et al., JAIR 2002) on Spark.

Synthetic positives are ``x + u (y - x)`` with ``x`` a real positive, ``y`` one of
its ``k`` nearest other positives (Euclidean, on standardized inputs) and
``u`` uniform in [0, 1].

Neighbours are exact for any number of columns. Positives are split at medians of
their widest column until each leaf fits a task, and every leaf gets the ball around
its vectors. A vector's neighbours in its own leaf bound how far the true ones can
be; only leaves whose ball reaches closer are searched as well. Identical vectors are
merged with a multiplicity first, so repeated values never multiply into pairs.
Randomness comes from hashes of ids and the seed, so the result does not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.ordering import ordered_prefix
from payrisk.session import checkpoint_root

SMOTE_COLUMNS = ("amount", "consumer_age", "consumer_phone_age", "merchant_account_age", "ltv")

#: Most leaves of the neighbour tree: their balls are sent to every task.
_MOST_LEAVES = 4096
#: Vectors that visit a leaf together.
_VISITORS = 20_000
_FOUND = "qid long, nid long, dist double, m long"


def _uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)


def median_leaves(vectors: DataFrame, cols: Sequence[str], size: int) -> DataFrame:
    """Add ``leaf``: vectors are halved at the median of their widest column until at most ``size`` are together.

    ``vectors`` are distinct. One pass over the data finds the cuts of all crowded leaves of a level.
    """
    tree = vectors.withColumn("leaf", F.lit(1).cast("long"))
    while True:
        sizes = [F.count("*").alias("n"), *[F.coalesce(F.stddev_pop(c), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(cols)]]
        crowded = tree.groupBy("leaf").agg(*sizes).where(F.col("n") > size)
        widest = F.array_max(F.array(*[F.struct(F.col(f"s{i}").alias("s"), F.lit(i).alias("i")) for i in range(len(cols))]))["i"]
        crowded = crowded.select("leaf", widest.alias("column")).checkpoint()
        if crowded.isEmpty():
            return tree
        held = tree.join(F.broadcast(crowded), "leaf", "left")  # at most two rows for each final leaf
        value = F.get(F.array(*cols), F.col("column"))
        middle = F.percentile_approx(value, F.lit(0.5), F.lit(1000))
        cuts = held.where("column is not null").groupBy("leaf").agg(F.when(middle < F.max(value), middle).otherwise((F.min(value) + F.max(value)) / 2).alias("cut"))
        held = held.join(F.broadcast(cuts), "leaf", "left")
        side = F.when(value > F.col("cut"), 1).otherwise(0)
        tree = held.withColumn("leaf", F.when(F.col("column").isNull(), F.col("leaf")).otherwise(2 * F.col("leaf") + side)).drop("column", "cut").checkpoint()


def _closest(queries: pa.Table, base: pa.Table, cols: Sequence[str], k: int) -> pa.Table:
    """The vectors of ``base`` that hold the ``k`` points nearest to each query, by brute force in blocks."""
    base = base.sort_by("vid")
    ids, copies = base.column("vid").to_numpy(), base.column("m").to_numpy()
    own, width = queries.column("vid").to_numpy(), min(k + 1, len(ids))
    parts = []
    for at in range(0, len(own), block := max(1, (1 << 21) // max(1, len(ids)))):
        some = own[at : at + block]
        dist = np.zeros((len(some), len(ids)))
        for c in cols:
            dist += (queries.column(c).to_numpy()[at : at + block, None] - base.column(c).to_numpy()[None]) ** 2
        near = np.sort(np.argpartition(dist, width - 1, axis=1)[:, :width], axis=1) if width else np.zeros((len(some), 0), int)
        times = copies[near] - (ids[near] == some[:, None])  # a vector's own copies but itself
        row, place = np.nonzero(times > 0)
        parts.append(pa.table([some[row], ids[near][row, place], np.sqrt(np.take_along_axis(dist, near, 1)[row, place]), times[row, place]], names=["qid", "nid", "dist", "m"]))
    return pa.concat_tables(parts) if parts else pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.int64())], names=["qid", "nid", "dist", "m"])


def _nearest_points(found: DataFrame, k: int) -> DataFrame:
    """Of found vectors, those that hold each query's ``k`` nearest points, as places ``_from`` to ``_to``."""
    so_far = F.sum("m").over(Window.partitionBy("qid").orderBy("dist", "nid").rowsBetween(Window.unboundedPreceding, 0))
    ranked = found.withColumn("_cum", so_far).where(F.col("_cum") - F.col("m") < k)
    return ranked.withColumns({"_from": F.col("_cum") - F.col("m"), "_to": F.least(F.col("_cum"), F.lit(k).cast("long"))}).drop("_cum")


def nearest_positives(pos: DataFrame, cols: Sequence[str], k: int, leaf_size: int = 4096) -> DataFrame:
    """``(vid, nid, rank)``: for each distinct positive vector ``vid``, its ``k`` nearest other positives, rank from 0.

    ``pos`` holds distinct vectors ``vid`` with columns ``cols`` and multiplicity
    ``m``. A neighbour vector with multiplicity ``m`` stands for ``m`` points;
    the vector itself stands for its other ``m - 1`` copies (at distance 0).
    Equal distances go to the smaller ``nid``, except at the last rank. Vectors with a
    null have no neighbours. Beyond ``4096 * leaf_size`` vectors, leaves grow.
    """
    checkpoint_root(pos.sparkSession)
    cols = list(cols)
    complete = pos.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
    complete = complete.select("vid", F.col("m").cast("long").alias("m"), *[F.col(c).cast("double").alias(c) for c in cols]).checkpoint()
    total = complete.count()
    tree = median_leaves(complete, cols, max(leaf_size, 2 * total // _MOST_LEAVES)).checkpoint()
    found = tree.groupBy("leaf").applyInArrow(lambda t: _closest(t, t, cols, k), _FOUND).checkpoint()
    centre = tree.groupBy("leaf").agg(F.array(*[F.avg(c) for c in cols]).alias("centre")).checkpoint()
    squares = F.zip_with(F.array(*cols), "centre", lambda x, c: (x - c) * (x - c))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    balls = tree.join(F.broadcast(centre), "leaf").groupBy("leaf").agg(F.max(apart).alias("radius"), F.first("centre").alias("centre")).collect()  # at most _MOST_LEAVES rows
    if len(balls) > 1:
        reach = _nearest_points(found, k).groupBy("qid").agg(F.max("dist").alias("reach"), F.max("_to").alias("points"))
        # A bound holds only where k points are known, and is widened by far more than rounding can take.
        bound = F.when(F.col("points") >= k, F.col("reach") * (1 + 1e-9) + 1e-12).otherwise(float("inf"))
        asking = tree.join(reach, tree["vid"] == reach["qid"], "left").select("vid", "leaf", *cols, F.coalesce(bound, F.lit(float("inf"))).alias("reach"))
        leaves, radius, centres = (np.array([r[name] for r in balls]) for name in ("leaf", "radius", "centre"))

        def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    away = np.sqrt(sum((part.column(c).to_numpy()[:, None] - own[None]) ** 2 for c, own in zip(cols, centres.T, strict=True)))
                    near = away * (1 - 1e-9) - radius < part.column("reach").to_numpy()[:, None]
                    row, leaf = np.nonzero(near & (part.column("leaf").to_numpy()[:, None] != leaves))
                    some = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([some.column("vid"), pa.array(leaves[leaf]), *[some.column(c) for c in cols]], names=["vid", "leaf", *cols])

        visits = asking.mapInArrow(visit, ", ".join(["vid long", "leaf long", *[f"`{c}` double" for c in cols]])).checkpoint()
        groups = F.ceil(F.count("*") / _VISITORS).cast("long").alias("groups")
        groups = visits.groupBy("leaf").agg(groups).checkpoint()  # at most _MOST_LEAVES rows
        visits = visits.join(F.broadcast(groups), "leaf").select("leaf", F.pmod(F.xxhash64("vid"), F.col("groups")).alias("part"), "vid", *cols)
        parts = groups.select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"))
        hosts = tree.join(F.broadcast(parts), "leaf").select("leaf", "part", "vid", "m", *cols)
        more = visits.groupBy("leaf", "part").cogroup(hosts.groupBy("leaf", "part")).applyInArrow(lambda q, b: _closest(q, b, cols, k), _FOUND)
        found = found.unionByName(more)
    ranks = _nearest_points(found, k)
    return ranks.select(F.col("qid").alias("vid"), "nid", F.explode(F.sequence(F.col("_from"), F.col("_to") - 1)).alias("rank"))


def smote(
    train: DataFrame,
    cols: Sequence[str] = SMOTE_COLUMNS,
    ratio: float = 1.0,
    k_max: int = 5,
    seed: int = 42,
    label: str = "label",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Training rows (``synthetic`` false) plus synthetic positives up to ``ratio`` positives per negative.

    Adds ``round(ratio * N) - P`` rows (none when that is not positive or there
    are fewer than two positives). ``train`` must already be imputed and
    standardized in ``cols``; synthetic rows have a NULL ``payment_id`` and take the
    columns ``carry`` from the real positive that they start from.
    """
    checkpoint_root(train.sparkSession)
    counts = train.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")).first()
    P, N = int(counts["P"]), int(counts["N"])
    real = train.select("payment_id", F.lit(False).alias("synthetic"), F.col(label).cast("int").alias("label"), *cols, *carry)
    need = int(round(ratio * N)) - P
    if need <= 0 or P < 2:
        return real
    k = min(k_max, P - 1)
    pos = train.where(F.col(label) == 1).select("payment_id", *cols, *carry)
    vecs = pos.groupBy(*cols).agg(F.count(F.lit(1)).alias("m"), F.min("payment_id").alias("vid"))
    vecs = vecs.checkpoint(eager=True)
    nn = nearest_positives(vecs, cols, k)
    # positives in a seeded order; synthetic j uses positive j mod P
    order = pos.withColumn("_h", F.xxhash64("payment_id", F.lit(seed)))
    order = ordered_prefix(order, [("_h", True), ("payment_id", True)], {"_i": F.lit(1)}, inclusive=False)
    per = need // P
    extra = need % P
    src = order.withColumn("_n", F.lit(per) + F.when(F.col("_i") < extra, 1).otherwise(0)).where(F.col("_n") > 0)
    src = src.join(vecs.select(*cols, "vid"), list(cols))
    gen = src.select("payment_id", "vid", *cols, *carry, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_j"))
    gen = gen.withColumns({
        "rank": F.pmod(F.xxhash64("payment_id", "_j", F.lit(seed), F.lit(1)), F.lit(k)).cast("int"),
        "_u": _uniform("payment_id", "_j", F.lit(seed), F.lit(2)),
    })
    nb = nn.join(vecs.select(F.col("vid").alias("nid"), *[F.col(c).alias(f"n_{c}") for c in cols]), "nid")
    g = gen.join(nb, ["vid", "rank"])
    syn = g.select(
        F.lit(None).cast("bigint").alias("payment_id"), F.lit(True).alias("synthetic"), F.lit(1).alias("label"),
        *[(F.col(c) + F.col("_u") * (F.col(f"n_{c}") - F.col(c))).alias(c) for c in cols], *carry,
    )
    return real.unionByName(syn)
