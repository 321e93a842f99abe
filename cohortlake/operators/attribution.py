"""What campaigns bring in: purchases lost without a campaign, and when a month's spend is paid back."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import money, month_start_date, normalize_text

#: Above this many campaigns the steps between them no longer fit the equations solved in memory (200 MB a matrix).
MOST_CAMPAIGNS = 5_000


def campaign_steps(users: DataFrame, conversions: DataFrame, clicks: DataFrame) -> DataFrame:
    """How often one campaign's touch follows another's on the users' paths.

    A path holds a user's campaign conversions and email clicks in order of time; for
    buyers, those up to the day of the first plan.  One row per campaign and next campaign
    (null at the end of a path, with ``bought`` telling how it ended): ``steps``, and
    ``starts``, those from the first touch of a path.
    """
    plans = users.groupBy("user_id").agg(F.min(F.least("subscr_3m_date", "subscr_12m_date")).alias("first_plan"))

    def touches(events: DataFrame, channel: str, campaign: str, time: str) -> DataFrame:
        named = events.where(F.col("user_id").isNotNull() & F.col(campaign).isNotNull())
        return named.select("user_id", F.col(time).alias("time"), F.lit(channel).alias("channel"), normalize_text(campaign).alias("campaign"))

    both = touches(conversions, "web", "campaign_name", "signup_date").unionByName(touches(clicks, "email", "emails", "clicked_email"))
    path = Window.partitionBy("user_id").orderBy("time", "channel", "campaign")
    steps = both.join(plans, "user_id").where(F.col("first_plan").isNull() | (F.to_date("time") <= F.col("first_plan"))).select(
        "channel",
        "campaign",
        F.lead("channel").over(path).alias("next_channel"),
        F.lead("campaign").over(path).alias("next_campaign"),
        (F.row_number().over(path) == 1).alias("first"),
        F.col("first_plan").isNotNull().alias("buyer"),
    )
    bought = F.when(F.col("next_channel").isNull(), F.col("buyer"))
    return steps.groupBy("channel", "campaign", "next_channel", "next_campaign", bought.alias("bought")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_if("first").alias("starts")
    )


def expected_visits(chances: np.ndarray) -> np.ndarray:
    """The inverse of 1 - ``chances``, by elimination; no pivoting is needed, as every path ends.

    Written without matrix routines, whose threads can hang in a process that has started Spark.
    """
    size = len(chances)
    both = np.hstack([np.eye(size) - chances, np.eye(size)])
    for i in range(size):
        both[i] /= both[i, i]
        others = both[:, i].copy()
        others[i] = 0.0
        both -= others[:, None] * both[i]
    return both[:, size:]


def campaign_removal_effect(users: DataFrame, conversions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per channel and campaign: the share of purchases lost without it, and the buyers credited to it.

    Users move between campaigns as a Markov chain.  Without a campaign, every path that
    reaches it ends without a purchase.  Only the table of steps between campaigns, which
    does not grow with the users, is brought together to solve the chain.
    """
    spark = users.sparkSession
    steps = campaign_steps(users, conversions, clicks).limit(MOST_CAMPAIGNS**2).collect()
    states = sorted({(r.channel, r.campaign) for r in steps})
    if len(states) > MOST_CAMPAIGNS:
        raise ValueError(f"{len(states)} campaigns are more than the {MOST_CAMPAIGNS} that can be compared")
    place = {state: i for i, state in enumerate(states)}
    following, bought, starts = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    leaving = np.zeros(len(states))
    for r in steps:
        i = place[r.channel, r.campaign]
        leaving[i] += r.steps
        starts[i] += r.starts
        if r.next_channel is not None:
            following[i, place[r.next_channel, r.next_campaign]] += r.steps
        elif r.bought:
            bought[i] += r.steps
    effect = np.zeros(len(states))
    if bought.any():
        # Expected visits to each campaign from each other one; every path ends, so the inverse exists.
        visits = expected_visits(following / leaving[:, None])
        buying = (visits * (bought / leaving)).sum(1)
        first = starts / starts.sum()
        reached = (first[:, None] * visits).sum(0) / np.diag(visits)
        effect = reached * buying / (first * buying).sum()
    credit = bought.sum() * effect / (effect.sum() or 1.0)
    rows = [(*state, float(e), float(c)) for state, e, c in zip(states, effect, credit, strict=True)]
    return spark.createDataFrame(rows, "channel string, campaign string, removal_effect double, credited_buyers double")


def cohort_payback(users: DataFrame, performance: DataFrame, as_of: dt.date | str, price_3m: str, price_12m: str) -> DataFrame:
    """Per signup month and months since: what its users' plans brought up to then, against that month's ad spend.

    Plans that started before the signup count from the signup month.  Nothing dated after
    ``as_of`` counts.  ``payback`` is null unless the month's spend, after refunds, is above 0.
    """
    today = F.lit(str(as_of)).cast("date")

    def event(day: str, users_: int, price: str):
        return F.struct(F.to_date(day).alias("day"), F.lit(users_).alias("users"), F.lit(price).cast("decimal(20,2)").alias("revenue"))

    cohort = month_start_date("signup_date").alias("signup_month")
    events = F.array(event("signup_date", 1, "0"), event("subscr_3m_date", 0, price_3m), event("subscr_12m_date", 0, price_12m))
    members = users.where(F.to_date("signup_date") <= today).dropDuplicates(["user_id"]).select(cohort, F.inline(events))
    number = F.greatest(F.lit(0), F.months_between(month_start_date("day"), "signup_month").cast("int"))  # first days: whole months
    monthly = members.where(F.col("day") <= today).groupBy("signup_month", number.alias("month_number")).agg(F.sum("users").alias("users"), F.sum("revenue").alias("revenue"))
    months = F.sequence(F.lit(0), F.months_between(F.trunc(today, "month"), "signup_month").cast("int"))
    grid = monthly.select("signup_month").distinct().select("signup_month", F.explode(months).alias("month_number"))
    spend = (
        performance.where(F.col("year_month_day") <= today)
        .groupBy(month_start_date("year_month_day").alias("signup_month"))
        .agg(F.coalesce(F.sum(money("cost")), F.lit(0)).cast("double").alias("spend"))
    )
    so_far = Window.partitionBy("signup_month").orderBy("month_number")
    return (
        grid.join(monthly, ["signup_month", "month_number"], "left")
        .join(spend, "signup_month", "left")
        .select(
            "signup_month",
            F.col("month_number").cast("bigint").alias("month_number"),
            F.sum("users").over(so_far).alias("users"),
            F.coalesce("spend", F.lit(0.0)).alias("spend"),
            F.sum("revenue").over(so_far).cast("double").alias("revenue"),
        )
        .select("*", F.when(F.col("spend") > 0, F.col("revenue") / F.col("spend")).alias("payback"))
    )
