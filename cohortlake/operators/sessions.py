"""Splitting each user's visits into sessions at gaps of more than 30 minutes.

Time is cut into buckets exactly one gap long.  Two visits in the same bucket
are less than a gap apart, so a session can only start at the first visit of a
bucket: it does when the user's previous active bucket ended more than a gap
earlier.  That decision needs one row per (user, active bucket), not the visits
themselves, so no visit is ever sorted or windowed:

1. visits are shuffled once by (user, bucket) and aggregated per (user, bucket,
   page); a crawler's visits spread over all of its buckets;
2. per (user, bucket): first and last visit, then a window over each user's
   buckets (bounded by the length of the history divided by the gap) marks the
   session starts and carries the current start forward;
3. the per-page rows take their bucket's session start and are rolled up per
   (user, session).

Gaps are measured on zone-free timestamps in microseconds, so the session time
zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import epoch_micros, floor_div

DEFAULT_GAP_MINUTES = 30


def session_starts(buckets: DataFrame, gap_micros: int) -> DataFrame:
    """(user_id, bucket) -> session_start, from each bucket's first and last visit."""
    w = Window.partitionBy("user_id").orderBy("bucket")
    gap = F.lit(gap_micros).cast("bigint")
    marked = buckets.select(
        "user_id",
        "bucket",
        "bucket_first",
        F.when(
            F.lag("last_us").over(w).isNull() | (F.col("first_us") - F.lag("last_us").over(w) > gap),
            F.col("bucket_first"),
        ).alias("starts_here"),
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("user_id", "bucket", F.last("starts_here", ignorenulls=True).over(upto).alias("session_start"))


def web_sessions(visits: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, session_start, session_end, visits, distinct_pages, landing_page."""
    gap_micros = gap_minutes * 60 * 1_000_000
    rows = visits.where(F.col("user_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "user_id", "visit_date", "webpages", floor_div(epoch_micros("visit_date"), gap_micros).alias("bucket")
    )
    # One shuffle by (user, bucket) serves the per-page aggregate, the per-bucket aggregate and
    # the join back to the session starts; a hot user is spread over all of its buckets.
    pages = rows.repartition("user_id", "bucket").groupBy("user_id", "bucket", "webpages").agg(
        F.count(F.lit(1)).alias("n"), F.min("visit_date").alias("first_at"), F.max("visit_date").alias("last_at")
    )
    buckets = pages.groupBy("user_id", "bucket").agg(
        F.min("first_at").alias("bucket_first"), F.max("last_at").alias("bucket_last")
    ).select(
        "user_id",
        "bucket",
        "bucket_first",
        epoch_micros("bucket_first").alias("first_us"),
        epoch_micros("bucket_last").alias("last_us"),
    )
    per_page = (
        pages.join(session_starts(buckets, gap_micros), ["user_id", "bucket"])
        .groupBy("user_id", "session_start", "webpages")
        .agg(F.sum("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )
    return per_page.groupBy("user_id", "session_start").agg(
        F.max("last_at").alias("session_end"),
        F.sum("n").alias("visits"),
        F.count("webpages").alias("distinct_pages"),
        F.min(F.when(F.col("first_at") == F.col("session_start"), F.col("webpages"))).alias("landing_page"),
    )
