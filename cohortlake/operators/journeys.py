"""How users come in, move on and buy: entry paths, page steps, retention and credited plan revenue.

Events are counted per user, day or page list before they are joined, so a visitor or
campaign with very many rows costs no more than its distinct values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import join_per_user, month_start_date, normalize_text, percentage
from .subscriptions import MONTHLY_PLAN_MONTHS, acquisition_three_way, join_user_channels
from .web import window_first_visit


def trial_conversion_by_channel_and_landing(users: DataFrame, conversions: DataFrame, visits: DataFrame) -> DataFrame:
    """Per acquisition channel and first page: trial users, those with a 3-month plan, and their share.

    Users without a visit, or whose first visit has no page, are in the group of the null page.
    """
    trial = users.where(F.col("trial_date").isNotNull()).groupBy("user_id").agg(F.max(F.col("subscr_3m_date").isNotNull()).alias("bought"))
    paths = join_user_channels(trial, conversions).join(window_first_visit(visits), "user_id", "left")
    counts = paths.groupBy(acquisition_three_way().alias("acquisition_type"), "first_visit_page").agg(
        F.count(F.lit(1)).alias("trial_users"), F.count_if("bought").alias("buyers")
    )
    return counts.select("*", percentage("buyers", "trial_users").alias("conversion_rate"))


def page_transitions(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Steps from each page to the next one of the same visit (null where the visit ends), and their share.

    Pages are compared without outer spaces, case and one trailing slash.
    """
    lists = visits.where(F.col("user_id").isNotNull() & F.col("webpages").isNotNull()).groupBy("user_id", "webpages").agg(F.count(F.lit(1)).alias("n"))
    real = join_per_user(lists, users.select("user_id").distinct()).groupBy("webpages").agg(F.sum("n").alias("n"))

    def page(raw):
        name = normalize_text(raw)
        return F.when((F.length(name) > 1) & name.endswith("/"), F.substring(name, F.lit(1), F.length(name) - 1)).otherwise(name)

    pages = real.select("n", F.filter(F.transform(F.split("webpages", ","), page), lambda p: p != "").alias("pages"))
    steps = (
        pages.select("n", "pages", F.posexplode("pages").alias("place", "from_page"))
        .groupBy("from_page", F.get("pages", F.col("place") + 1).alias("to_page"))
        .agg(F.sum("n").alias("steps"))
    )
    return steps.select("*", percentage("steps", F.sum("steps").over(Window.partitionBy("from_page"))).alias("share"))


def visit_retention_by_cohort(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Per signup month and months since: how many of the month's users visited the site, and their share."""
    signups = users.groupBy("user_id").agg(month_start_date(F.min("signup_date")).alias("signup_month"))
    sizes = signups.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = visits.select("user_id", month_start_date("visit_date").alias("visit_month")).distinct()
    number = F.months_between("visit_month", "signup_month").cast("bigint")  # both are first days: a whole number
    counts = (
        active.join(signups, "user_id")
        .where("visit_month >= signup_month")
        .groupBy("signup_month", number.alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counts.join(sizes, "signup_month").select(
        "signup_month", "month_number", "cohort_users", "active_users", percentage("active_users", "cohort_users").alias("retention_rate")
    )


def plan_expiry_outcomes(users: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per month in which 3-month plans end: users who took the yearly plan by then, later, or not up to ``as_of``."""
    today = F.lit(str(as_of)).cast("date")
    ended = (
        users.where(F.col("subscr_3m_date").isNotNull())
        .dropDuplicates(["user_id"])
        .select(F.add_months("subscr_3m_date", MONTHLY_PLAN_MONTHS).alias("end"), F.when(F.col("subscr_12m_date") <= today, F.col("subscr_12m_date")).alias("yearly"))
        .where(F.col("end") <= today)
    )
    counts = ended.groupBy(month_start_date("end").alias("month")).agg(
        F.count(F.lit(1)).alias("ended"),
        F.count_if(F.col("yearly") <= F.col("end")).alias("upgraded_in_time"),
        F.count_if(F.col("yearly") > F.col("end")).alias("upgraded_later"),
        F.count_if(F.col("yearly").isNull()).alias("lapsed"),
    )
    return counts.select("*", percentage("upgraded_in_time", "ended").alias("upgrade_rate"))


def multi_touch_plan_revenue(users: DataFrame, conversions: DataFrame, clicks: DataFrame, price_3m: str, price_12m: str) -> DataFrame:
    """Plan prices split equally over the buyer's campaign conversions and email clicks up to the purchase day.

    Purchases without any such touch are credited in full to the channel 'none'.
    """
    plans = F.array(
        F.struct(F.lit("3-month").alias("plan"), F.col("subscr_3m_date").alias("bought_on"), F.lit(float(price_3m)).alias("price")),
        F.struct(F.lit("yearly").alias("plan"), F.col("subscr_12m_date").alias("bought_on"), F.lit(float(price_12m)).alias("price")),
    )
    purchases = users.dropDuplicates(["user_id"]).select("user_id", F.inline(plans)).where("bought_on is not null")

    def touches(events: DataFrame, channel: str, campaign: str, time: str) -> DataFrame:
        keys = [F.lit(channel).alias("channel"), normalize_text(campaign).alias("campaign"), F.to_date(time).alias("day")]
        return events.where(F.col("user_id").isNotNull()).groupBy("user_id", *keys).agg(F.count(F.lit(1)).alias("n"))

    web = touches(conversions.where(F.col("campaign_name").isNotNull()), "web", "campaign_name", "signup_date")
    before = web.unionByName(touches(clicks, "email", "emails", "clicked_email")).alias("t")
    credited = (
        purchases.alias("p")
        .join(before, F.expr("p.user_id = t.user_id and t.day <= p.bought_on"), "left")
        .groupBy("p.user_id", "plan", "price", F.coalesce("channel", F.lit("none")).alias("channel"), "campaign")
        .agg(F.coalesce(F.sum("n"), F.lit(1)).alias("n"))
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("user_id", "plan"))
    return (
        credited.withColumn("credit", F.col("price") * share)
        .groupBy("channel", "campaign")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("credit").alias("revenue"))
    )
