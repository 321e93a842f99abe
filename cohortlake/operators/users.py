"""User profile mart: conversion totals, acquisition channel and visit span per staged user.

Plan shape: conversions and visits are aggregated per user first (partial
aggregation on the map side, so a crawler id holding a large share of the visits
costs one pre-aggregated row per task), then joined to the users.  Aggregating
before joining also prevents the fan-out of joining two event tables to users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import coalesce_zero, day_diff, join_user_rows

USER_COLUMNS = (
    "user_id",
    "email",
    "age",
    "registration_type",
    "signup_date",
    "signup_date_clean",
    "trial_date",
    "subscr_3m_date",
    "subscr_12m_date",
    "marketing_12m_subscr",
)


def agg_user_conversions(conversions: DataFrame) -> DataFrame:
    """Per user id: conversion count, earliest time, counts per clean channel, greatest campaign name.

    ``last_campaign`` is the alphabetical maximum of the (untrimmed) name, not the latest one.
    """
    return (
        conversions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_conversions"),
            F.min("signup_date").alias("first_conversion_date"),
            F.count_if(F.col("conversion_type") == "paid").alias("paid_conversions"),
            F.count_if(F.col("conversion_type") == "organic").alias("organic_conversions"),
            F.max("campaign_name").alias("last_campaign"),
        )
    )


def agg_user_visits(visits: DataFrame) -> DataFrame:
    """Per user id: visit count, first and last visit time."""
    return (
        visits.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_visits"),
            F.min("visit_date").alias("first_visit_date"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )


def acquisition_two_way(paid_conversions) -> F.Column:
    """'paid' with any exactly-paid conversion, else 'organic' (also for users without conversions)."""
    return F.when(paid_conversions > 0, F.lit("paid")).otherwise(F.lit("organic"))


def merge_user_conversions(partials: DataFrame) -> DataFrame:
    """Combine several per-user conversion aggregates (e.g. earlier state and a new batch)."""
    return partials.groupBy("user_id").agg(
        F.sum("total_conversions").alias("total_conversions"),
        F.min("first_conversion_date").alias("first_conversion_date"),
        F.sum("paid_conversions").alias("paid_conversions"),
        F.sum("organic_conversions").alias("organic_conversions"),
        F.max("last_campaign").alias("last_campaign"),
    )


def merge_user_visits(partials: DataFrame) -> DataFrame:
    """Combine several per-user visit aggregates."""
    return partials.groupBy("user_id").agg(
        F.sum("total_visits").alias("total_visits"),
        F.min("first_visit_date").alias("first_visit_date"),
        F.max("last_visit_date").alias("last_visit_date"),
    )


def mart_users(users: DataFrame, conversions: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per staged user row (repeated user rows repeat), 21 columns."""
    return profile_from_aggregates(users, agg_user_conversions(conversions), agg_user_visits(visits))


def join_user_activity(users: DataFrame, conv: DataFrame, vis: DataFrame) -> DataFrame:
    """Staged users with their conversion and visit aggregates (two left joins; every user row kept)."""
    return join_user_rows(join_user_rows(users.select(*USER_COLUMNS), conv), vis)


def user_activity_lags() -> list[F.Column]:
    """Calendar days from signup to first conversion, and from first to last visit."""
    return [
        day_diff("first_conversion_date", "signup_date").alias("days_to_conversion"),
        day_diff("last_visit_date", "first_visit_date").alias("days_active"),
    ]


def profile_from_aggregates(users: DataFrame, conv: DataFrame, vis: DataFrame) -> DataFrame:
    """The user profile from staged user rows and per-user conversion and visit aggregates."""
    joined = join_user_activity(users, conv, vis)
    lags = user_activity_lags()
    paid = coalesce_zero("paid_conversions")
    return joined.select(
        *USER_COLUMNS,
        coalesce_zero("total_conversions").alias("total_conversions"),
        paid.alias("paid_conversions"),
        coalesce_zero("organic_conversions").alias("organic_conversions"),
        "first_conversion_date",
        "last_campaign",
        acquisition_two_way(paid).alias("acquisition_type"),
        lags[0],
        coalesce_zero("total_visits").alias("total_visits"),
        "first_visit_date",
        "last_visit_date",
        lags[1],
    )
