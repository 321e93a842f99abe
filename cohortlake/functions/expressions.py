"""Shared column expressions.

All of these are built from Spark's own functions, so they stay inside whole-stage
code generation; no Python runs per row.

Rounding is exact.  Ratios are computed in 64-bit integers (``2an + d`` integer
divided by ``2d``) instead of in doubles or in Spark's decimal division, whose
six-digit intermediate scale can round twice.  Money is held in cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters, then lower-case.

    Only the space character is trimmed: tabs and other white space stay, so
    ``'Welcome\\t'`` keeps its tab.
    """
    return F.lower(F.trim(_col(c)))


def to_day(c: ColumnOrName) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.to_date(_col(c))


def month_start_date(c: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_start_ts(c: ColumnOrName) -> Column:
    """First instant of the month, as a zone-free timestamp (independent of session time zone)."""
    return month_start_date(c).cast("timestamp_ntz")


def year_start_ts(c: ColumnOrName) -> Column:
    return F.trunc(F.to_date(_col(c)), "year").cast("timestamp_ntz")


def hour_start(c: ColumnOrName) -> Column:
    """Start of the clock hour of a zone-free timestamp, computed without any time zone."""
    ts = _col(c)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def epoch_micros(c: ColumnOrName) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, computed without any time zone."""
    ts = _col(c)
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * F.lit(86_400_000_000)
        + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    )


def floor_div(num: Column, den: int) -> Column:
    """Exact floor division of a bigint column by a positive constant."""
    d = F.lit(den).cast("bigint")
    return ((num - F.pmod(num, d)) / d).cast("bigint")


def day_diff(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed number of calendar days from ``start`` to ``end``; null if either is null."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def money(c: ColumnOrName) -> Column:
    """Round to cents, halves away from zero on the shortest decimal form (1.005 -> 1.01).

    Returned as ``decimal(20,2)`` so that sums are exact whatever the order.
    """
    return F.round(_col(c), 2).cast("decimal(20,2)")


def cents(c: ColumnOrName) -> Column:
    """A ``decimal(*,2)`` money value as whole cents (bigint)."""
    return (_col(c) * 100).cast("bigint")


def coalesce_zero(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


def _half_away_quotient(num: Column, den: Column, multiplier: int) -> Column:
    """round(num * multiplier / den), halves away from zero, for den > 0, in integers."""
    a = F.abs(num) * F.lit(multiplier) * F.lit(2) + den
    b = den * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(num < 0, -q).otherwise(q)


def rounded_ratio(
    num: ColumnOrName,
    den: ColumnOrName,
    multiplier: int,
    places: int,
    zero_when_undefined: bool = True,
) -> Column:
    """``num * multiplier / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are integer columns.  When ``den`` is not positive (or null)
    the ratio is 0 (``zero_when_undefined``) or null; otherwise a null numerator
    gives null.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    scaled = _half_away_quotient(n, d, multiplier * 10**places)
    value = scaled.cast("double") / F.lit(float(10**places))
    fallback = F.lit(0.0) if zero_when_undefined else F.lit(None).cast("double")
    return F.when(d > 0, value).otherwise(fallback)


def percentage(num: ColumnOrName, den: ColumnOrName, places: int = 2, zero_when_undefined: bool = True) -> Column:
    """``num * 100 / den`` rounded half up to ``places`` decimals; 0 (or null) if ``den`` <= 0."""
    return rounded_ratio(num, den, 100, places, zero_when_undefined)


def money_ratio(amount: ColumnOrName, den: ColumnOrName, zero_when_undefined: bool = True) -> Column:
    """A ``decimal(*,2)`` amount divided by an integer, to cents, halves away from zero."""
    return rounded_ratio(cents(amount), den, 1, 0, zero_when_undefined) / F.lit(100.0)


def money_to_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def join_user_rows(rows: DataFrame, per_user: DataFrame, how: str = "left", on: str | list[str] = "user_id") -> DataFrame:
    """Join with a table that has rows for every user, always by a shuffle.

    Such a table grows with the users, but compressed files make it look small enough to
    broadcast; the driver would then gather and hold every user's row.
    """
    return rows.join(per_user.hint("merge"), on, how)


#: Into how many parts the rows of one busy user are dealt when joined with a table of one row per user.
USER_PARTS = 16

#: A user with more than one in so many of all events is busy; there can't be more busy users than this.
BUSY_USER_SHARE = 1000


def deal_busy_users(events: DataFrame, per_user: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``_part``, so that a join on ``user_id`` and ``_part`` has each busy user's events in several tasks.

    Only the rows of busy users are repeated, once for every part.
    """
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    is_busy = F.col("user_id").isNotNull() & (F.col("_n") * BUSY_USER_SHARE > counts.select(F.sum("_n")).scalar())
    busy = F.broadcast(counts.where(is_busy).select("user_id", F.lit(True).alias("_busy")))
    # Events without a user match nothing, so they can be in any part.
    dealt = F.when(F.col("_busy") | F.col("user_id").isNull(), F.pmod(F.xxhash64(*events.columns), F.lit(USER_PARTS)).cast("int")).otherwise(0)
    last_part = F.when(F.col("_busy"), USER_PARTS - 1).otherwise(0)
    return (
        events.join(busy, "user_id", "left").withColumn("_part", dealt).drop("_busy"),
        per_user.join(busy, "user_id", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), last_part))).drop("_busy"),
    )


def join_per_user(events: DataFrame, per_user: DataFrame, how: str = "inner") -> DataFrame:
    """Join many events with one row per ``user_id``, dealing a busy user's events over several tasks.

    A crawler can hold a tenth of all visits.
    """
    dealt, repeated = deal_busy_users(events, per_user)
    return join_user_rows(dealt, repeated, how, ["user_id", "_part"]).drop("_part")
