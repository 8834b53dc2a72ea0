"""Column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage code
generation. Times are handled as zone-less ``TIMESTAMP_NTZ`` values and, for
arithmetic, as whole microseconds since 1970-01-01 00:00, which keeps every
result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Zone-less timestamp as microseconds since the epoch (BIGINT)."""
    interval = col(ts) - F.expr(_EPOCH)
    return (interval.cast("decimal(20,6)") * F.lit(MICROS_PER_SECOND)).cast("bigint")


def from_micros(us: str | Column) -> Column:
    """Inverse of :func:`micros`: microseconds back to ``TIMESTAMP_NTZ``."""
    seconds = col(us).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def floor_micros(us: str | Column, width_us: int) -> Column:
    """Start of the ``width_us`` bucket holding ``us``, aligned to the epoch."""
    return F.floor(col(us) / F.lit(width_us)).cast("bigint") * F.lit(width_us)


def truncate_ts(ts: str | Column, width_us: int) -> Column:
    """Start of the fixed window of ``width_us`` that holds ``ts`` (NTZ)."""
    return from_micros(floor_micros(micros(ts), width_us))


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``YYYY-MM-DD[ HH:MM[:SS]]`` text."""
    return F.lit(text).cast("timestamp_ntz")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``; NULL when ``den`` is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(num, den)


def zero_div(num: Column, den: Column) -> Column:
    """``num / den``; 0 when the denominator is 0, as classification metrics report it."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def label(c: str | Column = "fraud_flag") -> Column:
    """The fraud label with a missing value read as 0."""
    return F.coalesce(col(c), F.lit(0)).cast("int")


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into NULL (in Spark ``NaN > 1`` is true)."""
    x = col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0; a NULL condition counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def account_age_hours(pmt: str = "adjusted_pmt_created_at", acc: str = "adjusted_acc_created_at") -> Column:
    """Payment time minus account creation, in fractional hours; negative when creation is later."""
    return (micros(pmt) - micros(acc)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def account_age_risk(age_hours: Column) -> Column:
    """1 under 1 hour (negatives included), 0.5 under 24 hours, else 0; NULL age gives 0."""
    return (
        F.when(age_hours < 1, F.lit(1.0))
        .when(age_hours < 24, F.lit(0.5))
        .otherwise(F.lit(0.0))
    )


def amount_risk(amount: Column) -> Column:
    """1 above 10,000 yen, 0.5 above 5,000, else 0; NULL amount gives 0."""
    return F.when(amount > 10_000, F.lit(1.0)).when(amount > 5_000, F.lit(0.5)).otherwise(F.lit(0.0))


def consumer_age_risk(age: Column) -> Column:
    """1 when the (already imputed) age is under 25 or over 60, else 0."""
    return F.when((age < 25) | (age > 60), F.lit(1.0)).otherwise(F.lit(0.0))


# Risk levels: right-closed score ranges (0, 0.3], (0.3, 0.6], (0.6, 0.8], (0.8, 1].
RISK_LEVELS = (("Low", 0.0, 0.3), ("Medium", 0.3, 0.6), ("High", 0.6, 0.8), ("Very High", 0.8, 1.0))


def risk_level(score: Column, levels=RISK_LEVELS) -> Column:
    """Risk level of a score; a score of 0 (or outside every range) has none."""
    expr = None
    for name, lo, hi in levels:
        cond = (score > lo) & (score <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def identity_match(a: Column, b: Column) -> Column:
    """1 when both values are present and exactly equal, else 0."""
    return flag(a.isNotNull() & b.isNotNull() & (a == b))


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday of the zone-less time, else 0."""
    return flag(F.dayofweek(ts).isin(1, 7))


def spread_key(key: str | Column, tie: str | Column = "payment_id") -> list[Column]:
    """Window partition columns that keep NULL keys from piling into one task.

    Rows with a NULL key each get a group of their own (keyed by ``tie``);
    rows with a key share the key's group.
    """
    k = col(key)
    return [k, F.when(k.isNull(), col(tie))]
