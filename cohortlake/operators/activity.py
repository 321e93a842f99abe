"""How active users are over time: rolling visitors, time from trial to plan, engagement by status.

Events are reduced to one row per user and day before anything else, so no user has more
rows than there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import coalesce_zero, percentage
from .subscriptions import MONTHLY_PLAN_MONTHS, TRIAL_DAYS, YEARLY_PLAN_MONTHS, acquisition_three_way, join_user_channels

STATUSES = ("active_yearly", "active_monthly", "active_trial", "churned")


def _one_row_per_user(users: DataFrame) -> DataFrame:
    return users.where(F.col("user_id").isNotNull()).dropDuplicates(["user_id"])


def _window_changes(active: DataFrame, days: int, name: str) -> DataFrame:
    """(day, name): by how much the number of users active within ``days`` days changes on a day.

    After a visit a user counts for ``days`` days.  They start to count on a visit that follows
    a longer break, and stop ``days`` days after the last visit before one.
    """
    in_order = Window.partitionBy("user_id").orderBy("day")
    gaps = active.select(
        "day",
        F.coalesce(F.datediff("day", F.lag("day").over(in_order)) >= days, F.lit(True)).alias("starts"),
        F.coalesce(F.datediff(F.lead("day").over(in_order), "day") >= days, F.lit(True)).alias("ends"),
    )
    changes = F.filter(
        F.array(F.struct("day", F.col("starts").cast("int").alias("change")), F.struct(F.date_add("day", days).alias("day"), (-F.col("ends").cast("int")).alias("change"))),
        lambda c: c["change"] != 0,
    )
    return gaps.select(F.inline(changes)).groupBy("day").agg(F.sum("change").alias(name))


def rolling_active_users(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day: exact distinct real users with a visit on it, within 7 and within 28 days, and daily over monthly users."""
    active = visits.select("user_id", F.to_date("visit_date").alias("day")).where("day is not null").distinct().join(_one_row_per_user(users).select("user_id"), "user_id")
    daily = active.groupBy("day").agg(F.count(F.lit(1)).alias("daily_users"))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = calendar.join(daily, "day", "left")
    so_far = Window.orderBy("day")  # one row per day of the calendar
    for name, days in (("weekly_users", 7), ("monthly_users", 28)):
        changes = _window_changes(active, days, "change")
        counts = counts.join(changes, "day", "left").withColumn(name, coalesce_zero(F.sum("change").over(so_far))).drop("change")
    return counts.where("monthly_users > 0").select(
        "day", coalesce_zero("daily_users").alias("daily_users"), "weekly_users", "monthly_users", percentage(coalesce_zero("daily_users"), "monthly_users").alias("stickiness")
    )


def trial_to_plan_curve(users: DataFrame, conversions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per acquisition channel and day after the trial began: the share of users still without a plan.

    Users who are still waiting at ``as_of`` count among those at risk until then, and not as
    having decided against a plan (a Kaplan-Meier curve).
    """
    end = F.lit(str(as_of)).cast("date")
    bought = F.least(*[F.when(F.col(c) <= end, F.col(c)) for c in ("subscr_3m_date", "subscr_12m_date")])
    trials = (
        join_user_channels(_one_row_per_user(users), conversions)
        .select(acquisition_three_way().alias("acquisition_type"), F.to_date("trial_date").alias("trial_day"), bought.alias("bought"))
        .where((F.col("trial_day") <= end) & F.coalesce(F.col("bought") >= F.col("trial_day"), F.lit(True)))
    )
    leaving = trials.groupBy("acquisition_type", F.datediff(F.coalesce("bought", end), "trial_day").cast("bigint").alias("days")).agg(
        F.count("bought").alias("purchases"), F.count_if(F.col("bought").isNull()).alias("waiting")
    )
    by_days = Window.partitionBy("acquisition_type").orderBy("days")
    at_risk = F.sum(F.col("purchases") + F.col("waiting")).over(by_days.rowsBetween(0, Window.unboundedFollowing))
    return leaving.withColumn("at_risk", at_risk).select(
        "acquisition_type",
        "days",
        "at_risk",
        "purchases",
        "waiting",
        F.product(1 - F.col("purchases") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0)).alias("share_without_plan"),
    )


def _plans() -> list[tuple[str, Column, Column]]:
    """(status, first day, last day) of every plan of a user, the one that counts first in front."""
    trial = F.to_date("trial_date")
    return [
        ("active_yearly", F.col("subscr_12m_date"), F.add_months("subscr_12m_date", YEARLY_PLAN_MONTHS)),
        ("active_monthly", F.col("subscr_3m_date"), F.add_months("subscr_3m_date", MONTHLY_PLAN_MONTHS)),
        ("active_trial", trial, F.date_add(trial, TRIAL_DAYS)),
    ]


def status_on(day: Column) -> Column:
    """The subscription status that a user held on ``day``."""
    return F.coalesce(*[F.when(day.between(first, last), F.lit(status)) for status, first, last in _plans()], F.lit("churned"))


def engagement_by_subscription_status(users: DataFrame, visits: DataFrame, opens: DataFrame, clicks: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per status: the days that users held it, and their visits, email opens and clicks on these days.

    A user's time is cut where a plan begins or ends; between two cuts the status is the same,
    so days are counted by period and never listed.
    """
    end = F.lit(str(as_of)).cast("date")
    people = _one_row_per_user(users).withColumn("signup_day", F.to_date("signup_date")).where(F.col("signup_day") <= end)
    cuts = F.array("signup_day", *[cut for _, first, last in _plans() for cut in (first, F.date_add(last, 1))])
    inside = F.sort_array(F.array_distinct(F.filter(cuts, lambda cut: cut.between(F.col("signup_day"), end))))
    periods = people.withColumn("cuts", inside).select("*", F.posexplode("cuts").alias("place", "begin"))
    length = F.datediff(F.coalesce(F.get("cuts", F.col("place") + 1), F.date_add(end, 1)), "begin")
    days = periods.groupBy(status_on(F.col("begin")).alias("subscription_status")).agg(F.sum(length).alias("user_days"))

    names = ("visits", "opens", "clicks")
    times = (visits.select("user_id", F.col("visit_date").alias("at")), opens.select("user_id", F.col("open_email").alias("at")), clicks.select("user_id", F.col("clicked_email").alias("at")))
    counted = [events.groupBy("user_id", F.to_date("at").alias("day")).agg(*[(F.count(F.lit(1)) if n == name else F.lit(0).cast("bigint")).alias(n) for n in names]) for name, events in zip(names, times)]
    events = counted[0].unionByName(counted[1]).unionByName(counted[2]).join(people, "user_id").where(F.col("day").between(F.col("signup_day"), end))
    sums = events.groupBy(status_on(F.col("day")).alias("subscription_status")).agg(*[F.sum(n).alias(n) for n in names])
    all_statuses = users.sparkSession.createDataFrame([(s,) for s in STATUSES], "subscription_status string")
    joined = all_statuses.join(days, "subscription_status", "left").join(sums, "subscription_status", "left")
    counts = joined.select("subscription_status", *[coalesce_zero(c).alias(c) for c in ("user_days", *names)])
    return counts.select("*", percentage("visits", "user_days", zero_when_undefined=False).alias("visits_per_100_days"))
