"""Scalable running totals over a global or per-key order.

An unpartitioned window runs in one task. These helpers split the order into
pieces that many tasks can work on, then add the totals of earlier pieces:

* :func:`ordered_prefix` - running sums along a global order (optionally per
  group). Rows are cut into range buckets at approximate quantiles of the
  first order column; sums run inside each bucket and the totals of earlier
  buckets are added from a small, bounded offsets table.
* :func:`keyed_prefix` - running sums per key along time, where one key may
  hold a large share of all rows. Each key's rows are cut into day blocks, so
  a hot key spreads over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.columns import MICROS_PER_DAY, clean_double, col

#: Rows that one range bucket is meant to hold, and the finest cut of a column's quantiles.
BUCKET_ROWS = 250_000
FINEST_CUT = 4_000


def _range_edges(d: DataFrame, value: str, buckets: int | None) -> list[float]:
    """Values that cut a column into ranges of like row counts: as many as the rows need, or ``buckets``.

    The edges are approximate quantiles, found in one pass together with the row
    count. At most ``FINEST_CUT`` numbers reach the Spark driver whatever the
    data size.
    """
    cut = buckets or FINEST_CUT
    shares = ", ".join(f"{i / cut}D" for i in range(1, cut))
    if not shares:
        return []
    found = d.agg(F.count(value).alias("n"), F.expr(f"percentile_approx({value}, array({shares}), {10 * FINEST_CUT})").alias("e")).first()
    wanted = buckets or min(cut, max(8, found["n"] // BUCKET_ROWS))
    return [found["e"][i * cut // wanted - 1] for i in range(1, wanted)] if found["e"] else []


def _bucketize(df: DataFrame, value: Column, buckets: int | None, out: str) -> DataFrame:
    """Add ``out``: a range-bucket id of ``value``.

    Equal values always share a bucket. NULL values get bucket 0.
    """
    tmp = "_bk_value"
    d = df.withColumn(tmp, value.cast("double"))
    splits = [float("-inf"), *sorted({float(e) for e in _range_edges(d, tmp, buckets)}), float("inf")]
    if len(splits) < 3:
        return d.withColumn(out, F.lit(0.0)).drop(tmp)
    d = d.withColumn(tmp, F.coalesce(F.col(tmp), F.lit(float("-inf"))))
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(d).drop(tmp)


def magnitude_slice(value: str | Column) -> Column:
    """A range-bucket id for numbers of any size: steps of a thousandth of the magnitude."""
    v = col(value).cast("double")
    return F.signum(v) * F.floor(F.log1p(F.abs(v)) * 1024)


def ordered_prefix(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Mapping[str, Column],
    group: Sequence[str] = (),
    inclusive: bool = True,
    buckets: int | None = None,
    slices: Column | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add running sums of ``sums`` along ``order`` (``(column, ascending)`` pairs).

    With ``inclusive`` the current row counts; otherwise only rows strictly
    before it in the order. The order must be total (break ties with a key)
    unless tied rows may be summed in any order. Runs per ``group`` when given.
    ``slices`` gives the buckets of values whose spread is known, as numbers that
    never fall along the order, and saves the quantile pass. With ``totals`` each row also
    gets ``<name>_total``, the sum over its whole group.

    The input is shuffled once: bucket totals are read from the windowed rows
    (the last running sum of each bucket), so the plan reuses that exchange
    instead of computing the input a second time.
    """
    first, asc = order[0]
    bval = F.col(first).cast("double") if asc else -F.col(first).cast("double")
    d = _bucketize(df, bval, buckets, "_pb") if slices is None else df.withColumn("_pb", slices.cast("double"))
    sort_cols = [F.col(c).asc_nulls_first() if a else F.col(c).desc_nulls_last() for c, a in order]
    w_in = Window.partitionBy(*group, "_pb").orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = list(sums)
    d = d.withColumns({f"_v_{n}": F.coalesce(sums[n], F.lit(0)) for n in names})
    d = d.withColumns({f"_i_{n}": F.sum(f"_v_{n}").over(w_in) for n in names})
    d = d.withColumn("_at", F.count(F.lit(1)).over(w_in))
    bucket_tot = d.groupBy(*group, "_pb").agg(*[F.max_by(f"_i_{n}", "_at").alias(f"_t_{n}") for n in names])
    w_b = Window.partitionBy(*group).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(f"_t_{n}").over(w_b), F.lit(0)).alias(f"_o_{n}") for n in names]
    offsets = bucket_tot.select(*group, "_pb", *cols)
    if totals:
        grand = bucket_tot.groupBy(*group).agg(*[F.sum(f"_t_{n}").alias(f"{n}_total") for n in names])
        offsets = offsets.join(grand, list(group), "left") if group else offsets.crossJoin(grand)
    if not group:
        offsets = F.broadcast(offsets)  # one row per bucket
    d = d.join(offsets, [*group, "_pb"], "left")
    own = {n: F.col(f"_v_{n}") if not inclusive else F.lit(0) for n in names}
    d = d.withColumns({n: F.col(f"_i_{n}") - own[n] + F.coalesce(F.col(f"_o_{n}"), F.lit(0)) for n in names})
    drop = ["_pb", "_at"] + [f"_{p}_{n}" for n in names for p in ("v", "i", "o")]
    return d.drop(*drop)


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact, interpolated median of each numeric column; NULL and NaN don't count.

    Values are counted per (column, value) and the middle ones are found by a
    bucketed running count, so no task holds all distinct values of a column.
    """
    long = df.select([clean_double(c).alias(c) for c in cols]).unpivot([], list(cols), "_col", "_val")
    counts = long.where(F.col("_val").isNotNull()).groupBy("_col", "_val").agg(F.count(F.lit(1)).alias("_e"))
    ranked = ordered_prefix(counts, [("_val", True)], {"_b": F.col("_e")}, group=["_col"], inclusive=False,
                            slices=magnitude_slice("_val"), totals=True)
    n, first, end = F.col("_b_total"), F.col("_b"), F.col("_b") + F.col("_e")
    halves = [F.when((middle >= first) & (middle < end), 0.5).otherwise(0.0) for middle in (F.floor((n - 1) / 2), F.floor(n / 2))]
    share = halves[0] + halves[1]
    return ranked.where(share > 0).agg(*[F.sum(F.when(F.col("_col") == c, F.col("_val") * share)).alias(c) for c in cols])


def keyed_prefix(
    df: DataFrame,
    key: str | Column,
    us: str,
    tie: str,
    sums: Mapping[str, Column],
    inclusive: bool = False,
    block_us: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add per-key running sums along ``(us, tie)``; rows of a NULL key get NULL.

    Rows are partitioned by ``(key, block)`` with ``block = floor(us / block_us)``,
    so no single task holds a whole hot key. The totals of a key's earlier
    blocks come from a per-(key, block) aggregate, whose size is the number of
    active key-days rather than the number of rows; it is read from the
    windowed rows, so the input is shuffled once.
    """
    k = col(key)
    names = list(sums)
    d = df.withColumns({"_key": k, "_blk": F.floor(F.col(us) / F.lit(block_us)).cast("bigint")})
    d = d.withColumns({f"_v_{n}": F.coalesce(sums[n], F.lit(0)) for n in names})
    w_in = (
        Window.partitionBy("_key", "_blk", F.when(F.col("_key").isNull(), F.col(tie)))
        .orderBy(F.col(us), F.col(tie))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = d.withColumns({f"_i_{n}": F.sum(f"_v_{n}").over(w_in) for n in names})
    d = d.withColumn("_at", F.count(F.lit(1)).over(w_in))
    # block totals are the last running sums of each block, read from the windowed rows
    totals = (
        d.where(F.col("_key").isNotNull())
        .groupBy("_key", "_blk")
        .agg(*[F.max_by(f"_i_{n}", "_at").alias(f"_t_{n}") for n in names])
    )
    w_b = Window.partitionBy("_key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_key", "_blk", *[F.coalesce(F.sum(f"_t_{n}").over(w_b), F.lit(0)).alias(f"_o_{n}") for n in names]
    )
    d = d.join(offsets, ["_key", "_blk"], "left")
    own = {n: F.lit(0) if inclusive else F.col(f"_v_{n}") for n in names}
    d = d.withColumns(
        {
            n: F.when(F.col("_key").isNotNull(), F.col(f"_i_{n}") - own[n] + F.coalesce(F.col(f"_o_{n}"), F.lit(0)))
            for n in names
        }
    )
    return d.drop("_key", "_blk", "_at", *[f"_{p}_{n}" for n in names for p in ("v", "i", "o")])


def previous_rows(
    df: DataFrame,
    key: str | Column,
    us: str,
    tie: str,
    values: Sequence[str],
    n: int,
    block_us: int = MICROS_PER_DAY,
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: the key's up to ``n`` rows just before this one in ``(us, tie)`` order.

    The array holds structs of ``values`` (NULLs kept), oldest first; it is
    empty for a key's first row and for NULL keys. Rows are processed per
    ``(key, block)``; the last ``n`` rows of each block are carried forward
    through a small per-block summary, so a busy key never sits in one task.
    """
    k = col(key)
    # rows of a NULL key are spread by their tie; the windows and the join below then share one shuffle
    blk = F.when(k.isNull(), F.xxhash64(tie)).otherwise(F.floor(F.col(us) / F.lit(block_us)).cast("bigint"))
    d = df.withColumns({"_key": k, "_blk": blk})
    item = F.struct(F.col(us).alias("_u"), F.col(tie).alias("_t"), *[F.col(v).alias(v) for v in values])
    block = Window.partitionBy("_key", "_blk")
    d = d.withColumns({"_inb": F.collect_list(item).over(block.orderBy(us, tie).rowsBetween(-n, -1)),
                       "_rd": F.row_number().over(block.orderBy(F.col(us).desc(), F.col(tie).desc()))})
    tails = (
        d.where(F.col("_key").isNotNull() & (F.col("_rd") <= n))
        .groupBy("_key", "_blk")
        .agg(F.array_sort(F.collect_list(item)).alias("_tail"))
    )
    w_b = Window.partitionBy("_key").orderBy("_blk").rowsBetween(-n, -1)
    ctx = tails.select("_key", "_blk", F.flatten(F.collect_list("_tail").over(w_b)).alias("_ctx"))
    d = d.join(ctx, ["_key", "_blk"], "left")
    both = F.concat(F.coalesce(F.col("_ctx"), F.array().cast(d.schema["_inb"].dataType)), F.col("_inb"))
    last_n = F.slice(both, F.greatest(F.size(both) - F.lit(n) + 1, F.lit(1)), n)
    d = d.withColumn(out, F.when(F.col("_key").isNotNull(), last_n).otherwise(F.array().cast(d.schema["_inb"].dataType)))
    return d.drop("_key", "_blk", "_inb", "_rd", "_ctx")


def _bounds(width: int, closed: str) -> tuple[int, int]:
    """Offsets ``(low, high)``: the range holds the times in ``(t + low, t + high]``."""
    if closed == "left":
        return -width - 1, -1
    return -width, 0 if closed == "right" else -1


def range_counts(
    df: DataFrame,
    key: str | Column,
    us: str,
    widths: Mapping[str, int],
    closed: str = "left",
    null_value: int | None = 0,
    sums: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add, per output name, the number of the key's rows within a trailing time range.

    ``sums`` maps further output names to ``(value column, width)``; each gets
    ``<name>_sum`` and ``<name>_n``, the sum and count of non-NULL values in
    that range (so a mean is their ratio). The values must be integers or
    decimals, whose sums can be subtracted exactly.

    ``closed='left'`` counts other rows in ``[t - w, t)`` (rows at the same instant
    are not counted); ``closed='right'`` counts rows in ``(t - w, t]``, this one
    and same-instant rows included; ``closed='open'`` counts rows in ``(t - w, t)``.
    Rows with a NULL key get ``null_value``.

    Rows are partitioned by ``(key, bucket)`` with buckets as wide as the widest
    range; each row is also sent to the next bucket as context (with its other
    columns blanked, so the copy is small), so every bucket sees all the
    history its rows need. A key holding a third of all rows is spread over
    all of its time buckets, and rows of a NULL key over their instants. The
    input is read once and nothing is joined back. A range is the difference of
    two running totals, so the work grows with the rows and not with the rows
    in each range.
    """
    sums = dict(sums or {})
    width = max([*widths.values(), *[w for _, w in sums.values()]])
    k = col(key)
    d = df.withColumns({"_key": k, "_b": F.floor(F.col(us) / F.lit(width)).cast("bigint")})
    x = d.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_ctx"))
    x = x.where((F.col("_ctx") == 0) | F.col("_key").isNotNull())
    own = F.col("_ctx") == 0
    keep = {us, "_key", "_b", "_ctx", *[v for v, _ in sums.values()]}
    x = x.select(*[F.col(c) if c in keep else F.when(own, F.col(c)).alias(c) for c in x.columns])
    x = x.withColumn("_b", F.col("_b") + F.col("_ctx"))
    w = Window.partitionBy("_key", "_b", F.when(F.col("_key").isNull(), F.col(us))).orderBy(us)
    keyed = F.col("_key").isNotNull()

    def within(total: Callable[[], Column], width: int) -> Column:
        low, high = _bounds(width, closed)
        upto = [F.coalesce(total().over(w.rangeBetween(Window.unboundedPreceding, end)), F.lit(0)) for end in (high, low)]
        return upto[0] - upto[1]

    cnt = {}
    for name, wd in widths.items():
        c = within(lambda: F.count(F.lit(1)), wd).cast("bigint")
        cnt[name] = F.when(keyed, c).otherwise(F.lit(null_value).cast("bigint"))
    for name, (v, wd) in sums.items():
        cnt[f"{name}_sum"] = F.when(keyed, within(lambda v=v: F.sum(v), wd))
        cnt[f"{name}_n"] = F.when(keyed, within(lambda v=v: F.count(v), wd))
    out = x.withColumns(cnt).where(own)
    return out.drop("_key", "_b", "_ctx")
