"""Web behaviour: visit summaries, visits before signup, landing pages and traffic.

Visits are the largest table and one crawler id may hold a large share of them.
Everything here is arranged so that no single task receives a hot id's rows
unaggregated:

* per-user figures are aggregates (map-side partial aggregation first);
* the first visit is a ``min`` over a (time, page) struct instead of a window
  sorted per user;
* visits are joined to one row per user (signup time, copies, or conversion
  count), never to a many-to-many partner, with each user's visits dealt over
  several tasks (``join_per_user``) or counted per page before the join;
* the visit-conversion fan-out is weighted (``greatest(n, 1)``) or replicated
  after a many-to-one join, not produced by joining two event tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import coalesce_zero, day_diff, hour_start, join_per_user, join_user_rows, month_start_date, month_start_ts, percentage


def first_visit_struct() -> Column:
    """Orders visits by time then page, nulls last in both, for ``min``."""
    return F.struct(
        F.col("visit_date").isNull().alias("t_null"),
        F.col("visit_date").alias("t"),
        F.col("webpages").isNull().alias("p_null"),
        F.col("webpages").alias("p"),
    )


def user_signups(users: DataFrame) -> DataFrame:
    """One row per staged user id: signup time and the number of user rows (copies) with that id."""
    return users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("signup_date").alias("signup_at"),
    )


def window_first_visit(visits: DataFrame) -> DataFrame:
    """Each user's earliest visit (null times last, ties to the least page, null pages last)."""
    first = visits.groupBy("user_id").agg(F.min(first_visit_struct()).alias("f"))
    return first.select("user_id", F.col("f.t").alias("first_visit_date"), F.col("f.p").alias("first_visit_page"))


def agg_user_visit_summary(visits: DataFrame) -> DataFrame:
    """Per user id: visits, distinct days, first, last, distinct pages and span in days."""
    agg = visits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct(F.to_date("visit_date")).alias("unique_visit_days"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        F.count_distinct("webpages").alias("unique_pages_visited"),
    )
    return agg.select("*", day_diff("last_visit_date", "first_visit_date").alias("days_between_first_last_visit"))


def join_visits_before_signup(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Visits of staged users made at or before the signup time (inclusive, full timestamps)."""
    return join_per_user(visits, user_signups(users)).where(F.col("visit_date") <= F.col("signup_at"))


def visits_before_signup(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Per staged user id with at least one visit up to signup: pair count, first and last such visit.

    Pairs are (visit, user row); a user row present twice doubles the count, which is
    computed as visits times copies instead of by joining the copies.
    """
    before = join_visits_before_signup(visits, users)
    agg = before.groupBy("user_id").agg(
        (F.count(F.lit(1)) * F.max("copies")).alias("total_visits_before_signup"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_before_signup"),
    )
    return agg


def join_user_web(users: DataFrame, *per_user: DataFrame) -> DataFrame:
    """Staged users with per-user visit aggregates (left joins on user_id; every user row kept)."""
    out = users.select("user_id", "email", "age", "registration_type", "signup_date", "login_duration", "trial_date")
    for df in per_user:
        out = join_user_rows(out, df)
    return out


def first_visit_to_signup(first_visit) -> Column:
    """Calendar days from the first visit to signup; negative when the visit came later."""
    return day_diff("signup_date", first_visit)


def mart_web_behavior(users: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per staged user row, 19 columns.

    Visits are joined once to the per-user signup time (which also drops visits of
    ids that are not staged users before any aggregation).  The visit summary and
    the visits before signup come out of one aggregate whose buffers are all
    fixed-width, so Spark hash-aggregates it; the first visit, whose string
    tie-break needs a sort-based aggregate, is a separate aggregate over the same
    joined visits.
    """
    signups = user_signups(users)
    v = join_per_user(visits.where(F.col("user_id").isNotNull()), signups)
    before = F.col("visit_date") <= F.col("signup_at")
    agg = v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct(F.to_date("visit_date")).alias("unique_visit_days"),
        F.count_distinct("webpages").alias("unique_pages_visited"),
        F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
        (F.count_if(before) * F.max("copies")).alias("visits_before_signup"),
        F.max(F.when(before, F.col("visit_date"))).alias("last_visit_before_signup"),
    )
    first = v.groupBy("user_id").agg(F.min(first_visit_struct()).alias("first"))
    return behavior_from_aggregates(users, agg, first)


def behavior_from_aggregates(users: DataFrame, *per_user: DataFrame) -> DataFrame:
    """The web behaviour of staged user rows from aggregates of their visits, one row per user each."""
    return join_user_web(users, *per_user).select(
        "user_id",
        "email",
        "age",
        "registration_type",
        "signup_date",
        "login_duration",
        "total_visits",
        "unique_visit_days",
        "unique_pages_visited",
        "first_visit_date",
        "last_visit_date",
        day_diff("last_visit_date", "first_visit_date").alias("days_between_first_last_visit"),
        coalesce_zero("visits_before_signup").alias("visits_before_signup"),
        "last_visit_before_signup",
        F.col("first.t").alias("first_visit_timestamp"),
        F.col("first.p").alias("first_visit_page"),
        first_visit_to_signup(F.col("first.t")).alias("days_first_visit_to_signup"),
        F.col("login_duration").alias("first_visit_login_duration"),
        F.col("trial_date").isNotNull().alias("converted_to_trial"),
    )


def conversion_counts(conversions: DataFrame) -> DataFrame:
    """Conversions per non-null user id."""
    return conversions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_conv"))


def visit_conversion_flags(visits: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each visit once per conversion of its user (any timing), or once unmatched.

    Visits are joined to one conversion count per user (many-to-one) and then
    replicated ``n`` times, which equals the many-to-many join row for row.
    """
    joined = join_per_user(visits, conversion_counts(conversions), "left")
    n = F.coalesce(F.col("n_conv"), F.lit(0))
    return joined.select(
        "user_id",
        "visit_date",
        "webpages",
        F.to_date("visit_date").alias("visit_day"),
        month_start_ts("visit_date").alias("visit_month"),
        (n > 0).alias("converted"),
        F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("_copy"),
    ).drop("_copy")


def webpage_metrics(visits: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per page value, counted over the visit-conversion fan-out without materialising it.

    A visit of a user with n conversions stands for max(n, 1) rows of the fan-out,
    n of them converting; distinct visitors are those of the plain visits.
    """
    per_page_and_user = visits.groupBy("webpages", "user_id").agg(F.count(F.lit(1)).alias("n_visits"))
    joined = per_page_and_user.join(conversion_counts(conversions), "user_id", "left")
    n = F.coalesce(F.col("n_conv"), F.lit(0)).cast("bigint")
    agg = joined.groupBy("webpages").agg(
        F.sum(F.col("n_visits") * F.greatest(n, F.lit(1).cast("bigint"))).alias("total_visits"),
        F.count("user_id").alias("unique_visitors"),
        F.sum(F.col("n_visits") * n).alias("converting_visits"),
    )
    return agg.select(
        "webpages",
        "total_visits",
        "unique_visitors",
        "converting_visits",
        percentage("converting_visits", "total_visits").alias("conversion_rate"),
    )


def member_status(members: DataFrame, users: DataFrame) -> DataFrame:
    """One row per raw member id: whether it is a staged (real) user, and its raw bot flag."""
    real = users.select("user_id").distinct().select("user_id", F.lit(True).alias("is_real"))
    raw = members.groupBy("user_id").agg(F.max("user_bot").alias("user_bot"))
    return raw.join(real, "user_id", "left").select(
        "user_id", "user_bot", F.coalesce("is_real", F.lit(False)).alias("is_real")
    )


def web_daily_traffic(visits: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """Visits per day split by visitor class: real, excluded, unknown, anonymous.

    Visits are first counted per (day, user id) so that a crawler's rows collapse
    to one row per day before the lookup join.
    """
    per_user_day = visits.groupBy(F.to_date("visit_date").alias("visit_day"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    status = member_status(members, users)
    joined = per_user_day.join(status, "user_id", "left")
    uid = F.col("user_id")
    return joined.groupBy("visit_day").agg(
        F.sum("n").alias("visits"),
        F.count(uid).alias("unique_visitors"),
        F.coalesce(F.sum(F.when(F.col("is_real"), F.col("n"))), F.lit(0)).cast("bigint").alias("real_visits"),
        F.coalesce(F.sum(F.when(~F.col("is_real"), F.col("n"))), F.lit(0)).cast("bigint").alias("excluded_visits"),
        F.coalesce(F.sum(F.when(uid.isNotNull() & F.col("is_real").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_visits"),
        F.coalesce(F.sum(F.when(uid.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("anonymous_visits"),
    )


def landing_page_trial_rates(web: DataFrame) -> DataFrame:
    """Per first-visit page of real users: users, trial starters, trial rate, lower median days to signup."""
    from .subscriptions import nearest_rank_stats

    base = web.where(F.col("first_visit_page").isNotNull()).dropDuplicates(["user_id"])
    counts = base.groupBy("first_visit_page").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("converted_to_trial")).alias("trial_users"),
    )
    med = nearest_rank_stats(
        base.where(F.col("days_first_visit_to_signup").isNotNull()),
        "first_visit_page",
        "days_first_visit_to_signup",
        {"median_days_to_signup": 50},
    ).select("first_visit_page", "median_days_to_signup")
    return counts.join(med, "first_visit_page", "left").select(
        "first_visit_page",
        "users",
        "trial_users",
        percentage("trial_users", "users").alias("trial_rate"),
        "median_days_to_signup",
    )


def top_visitors(visits: DataFrame, members: DataFrame, limit: int = 100) -> DataFrame:
    """The ids with the most visit rows (ties by id), with their raw bot flag and share of all rows.

    The ranking is a top-k (each partition keeps its own best ``limit`` rows before
    the merge); the total row count is a scalar subquery.
    """
    counts = visits.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    top = counts.orderBy(F.col("visits").desc(), F.col("user_id").asc()).limit(limit)
    total = visits.select(F.count(F.lit(1))).scalar()
    flags = members.groupBy("user_id").agg(F.max("user_bot").alias("user_bot"), F.lit(True).alias("known"))
    ranked = top.join(flags, "user_id", "left")
    w = Window.orderBy(F.col("visits").desc(), F.col("user_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "user_id",
        "visits",
        F.coalesce("known", F.lit(False)).alias("known"),
        "user_bot",
        (F.col("visits") / total.cast("double")).alias("share"),
    )


def top_pages_by_visits(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited page values of each month (ties by page).

    The rank filter lets Spark cut each month to its top ``k`` on both sides of the
    shuffle (window group limit), so a month's full page list never meets in one task.
    """
    rows = visits.where(F.col("visit_date").isNotNull() & F.col("webpages").isNotNull())
    counts = rows.groupBy(month_start_date("visit_date").alias("month"), "webpages").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("user_id").alias("unique_visitors"),
    )
    w = Window.partitionBy("month").orderBy(F.col("visits").desc(), F.col("webpages").asc())
    return (
        counts.select("*", F.row_number().over(w).cast("bigint").alias("rank"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "webpages", "visits", "unique_visitors")
    )


def hourly_heavy_visitors(visits: DataFrame, members: DataFrame, threshold: int = 100) -> DataFrame:
    """Ids with at least ``threshold`` visit rows within one clock hour, with their raw bot flag."""
    rows = visits.where(F.col("user_id").isNotNull() & F.col("visit_date").isNotNull())
    agg = rows.groupBy(hour_start("visit_date").alias("hour_start"), "user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("webpages").alias("distinct_pages"),
    )
    flags = members.groupBy("user_id").agg(F.max("user_bot").alias("user_bot"))
    return (
        agg.where(F.col("visits") >= threshold)
        .join(flags, "user_id", "left")
        .select("hour_start", "user_id", "visits", "distinct_pages", "user_bot")
    )


def user_reactivations(users: DataFrame, visits: DataFrame, gap_days: int = 90) -> DataFrame:
    """Per month: real users whose visits resume after more than ``gap_days`` without a visit.

    Activity periods are sessions with a ``gap_days`` inactivity gap (the same
    bucketed gap logic as web sessions, so no per-user sorted window over all
    visits).  Every period after a user's first is a reactivation, dated by its
    first visit; a user has at most one period per ``gap_days`` of history, so the
    per-user window over periods is small.

    Pages don't matter here, and real users are picked from the periods, not from
    the far more numerous visits.
    """
    from .sessions import web_sessions

    real = users.select("user_id").distinct()
    without_pages = visits.withColumn("webpages", F.lit(None).cast("string"))
    periods = web_sessions(without_pages, gap_minutes=gap_days * 24 * 60).join(real, "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy("session_start")
    ordered = periods.select(
        "user_id", "session_start", F.lag("session_end").over(w).alias("previous_end")
    ).where(F.col("previous_end").isNotNull())
    return ordered.groupBy(month_start_date("session_start").alias("month")).agg(
        F.count(F.lit(1)).alias("reactivations"),
        F.count_distinct("user_id").alias("reactivated_users"),
        F.round(F.avg(F.datediff(F.to_date("session_start"), F.to_date("previous_end"))), 2).alias("avg_days_inactive"),
    )
