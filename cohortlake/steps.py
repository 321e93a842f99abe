"""Single model steps as runnable jobs, for inspecting one step on the raw tables.

Each function takes a Spark session and the raw-table folder and returns the
output of one step of the models: a scan, a sink, a filter, a join, an aggregate,
a derived column set or a quality check.  Derived-column steps return the input's
key columns plus the columns they derive.  The marts call the very same step
functions, so what is inspected here is what the marts compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import expressions as X
from .operators import campaigns, email, quality, staging, subscriptions, users, web
from .plans import build
from .plans.models import LAYERS, MODEL_LAYER, Models
from .sources.raw import RawTables, source_table_scan as scan_table
from .sources.schemas import SOURCE_GROUPS


def _m(spark: SparkSession, source_dir: str) -> Models:
    return Models(RawTables(spark, source_dir))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- scans and sinks -----------------------------------------------------------------


def source_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw table read by source group and name: (group, table_name, rows)."""
    return _union(
        [
            scan_table(spark, source_dir, group, table).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(group).alias("group"), F.lit(table).alias("table_name"), "rows"
            )
            for group, tables in SOURCE_GROUPS.items()
            for table in tables
        ]
    )


def sink_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged and intermediate models as views and read them back: (view, layer, rows)."""
    m = _m(spark, source_dir)
    parts = []
    for name in LAYERS["staging"] + LAYERS["intermediate"]:
        parts.append(
            build.build_model(m, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("view_name"), F.lit(MODEL_LAYER[name]).alias("layer"), "rows"
            )
        )
    return _union(parts)


def sink_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five marts as tables of the marts layer and read them back: (layer, table_name, rows)."""
    m = _m(spark, source_dir)
    parts = []
    for name in LAYERS["marts"]:
        stored = build.build_model(m, name)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(build.MART_LAYER).alias("layer"), F.lit(name).alias("table_name"), "rows"
            )
        )
    return _union(parts)


# -- filters -------------------------------------------------------------------------


def filter_real_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw member rows that are neither bots nor staff (a null flag drops the row)."""
    return staging.filter_real_users(RawTables(spark, source_dir).members)


def filter_conversion_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged conversions of exactly 'paid' or exactly 'organic' type, tagged with that channel."""
    conv = _m(spark, source_dir)["stg_conversions"]
    return _union(
        [subscriptions.filter_conversion_channel(conv, ch).withColumn("channel", F.lit(ch)) for ch in ("paid", "organic")]
    )


def filter_attributed_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged conversions naming a campaign (an empty name passes)."""
    return campaigns.filter_attributed_conversions(_m(spark, source_dir)["stg_conversions"])


# -- derived columns -----------------------------------------------------------------


def milestone_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: whether trial, 3-month and 12-month milestones are present."""
    return _m(spark, source_dir)["stg_users"].select("user_id", *subscriptions.milestone_flags())


def funnel_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: the furthest milestone reached."""
    return _m(spark, source_dir)["stg_users"].select("user_id", subscriptions.funnel_stage().alias("funnel_stage"))


def subscription_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: status at the end of the recorded history."""
    return _m(spark, source_dir)["stg_users"].select(
        "user_id", subscriptions.subscription_status(subscriptions.DEFAULT_AS_OF).alias("subscription_status")
    )


def funnel_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: the five signed day gaps between milestones."""
    return _m(spark, source_dir)["stg_users"].select("user_id", *subscriptions.funnel_durations())


def signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user: signup day, month start and year start."""
    return _m(spark, source_dir)["stg_users"].select("user_id", *subscriptions.signup_cohorts())


def _activity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    return users.join_user_activity(
        m["stg_users"], users.agg_user_conversions(m["stg_conversions"]), users.agg_user_visits(m["stg_visits"])
    )


def acquisition_two_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user row: 'paid' with any exactly-paid conversion, else 'organic'."""
    return _activity(spark, source_dir).select(
        "user_id", users.acquisition_two_way(X.coalesce_zero("paid_conversions")).alias("acquisition_type")
    )


def acquisition_three_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user row: 'paid', else 'organic', else 'unknown', by which channel has rows."""
    m = _m(spark, source_dir)
    return subscriptions.join_user_channels(m["stg_users"], m["stg_conversions"]).select(
        "user_id", subscriptions.acquisition_three_way().alias("acquisition_type")
    )


def user_activity_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user row: days from signup to first conversion and from first to last visit."""
    return _activity(spark, source_dir).select("user_id", *users.user_activity_lags())


def first_visit_to_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user row: calendar days from the first visit to signup."""
    m = _m(spark, source_dir)
    first = web.window_first_visit(m["stg_visits"].where(F.col("user_id").isNotNull()))
    return web.join_user_web(m["stg_users"], first).select(
        "user_id", web.first_visit_to_signup(F.col("first_visit_date")).alias("days_first_visit_to_signup")
    )


def email_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id and staged campaign: the five funnel percentages."""
    pivot = email.agg_email_pivot(_m(spark, source_dir)["int_email_funnel"])
    return pivot.select("user_id", "emails", *email.email_rates())


def _daily_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _m(spark, source_dir)
    listed = campaigns.join_campaign_attribution(m["stg_campaigns"], campaigns.agg_campaign_conversions(m["stg_conversions"]))
    return campaigns.join_campaign_daily(listed, campaigns.agg_campaign_daily(m["stg_campaign_performance"]))


def click_through_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign row and day: clicks per 100 impressions to 4 places (0 without impressions)."""
    return _daily_campaigns(spark, source_dir).select(
        "campaign_id", "year_month_day", campaigns.click_through_rate("daily_clicks", "daily_impressions").alias("click_through_rate")
    )


def cost_per_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign row and day: cost per click to cents (0 without clicks)."""
    return _daily_campaigns(spark, source_dir).select(
        "campaign_id", "year_month_day", campaigns.cost_per_click("daily_cost_dec", "daily_clicks").alias("cost_per_click")
    )


def cost_per_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign row and day: the day's cost over lifetime conversions, to cents."""
    return _daily_campaigns(spark, source_dir).select(
        "campaign_id",
        "year_month_day",
        campaigns.cost_per_conversion("daily_cost_dec", X.coalesce_zero("total_conversions")).alias("cost_per_conversion"),
    )


# -- joins ---------------------------------------------------------------------------


def join_user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with their conversion and visit aggregates."""
    return _activity(spark, source_dir)


def join_user_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with their first paid and organic conversion aggregates."""
    m = _m(spark, source_dir)
    return subscriptions.join_user_channels(m["stg_users"], m["stg_conversions"])


def join_user_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with their per-campaign email counts (users without events drop out)."""
    m = _m(spark, source_dir)
    return email.join_user_email(m["stg_users"], email.agg_email_pivot(m["int_email_funnel"]))


def join_campaign_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign rows with their daily metric sums by exact id."""
    m = _m(spark, source_dir)
    daily = campaigns.agg_campaign_daily(m["stg_campaign_performance"])
    return campaigns.join_campaign_daily(m["stg_campaigns"], daily).withColumn(
        "daily_cost", F.col("daily_cost_dec").cast("double")
    ).drop("daily_cost_dec")


def join_campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign daily rows with lifetime conversions of their normalised name."""
    return _daily_campaigns(spark, source_dir).withColumn("daily_cost", F.col("daily_cost_dec").cast("double")).drop(
        "daily_cost_dec"
    )


def join_visits_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits of staged users at or before their signup time."""
    m = _m(spark, source_dir)
    return web.join_visits_before_signup(m["stg_visits"], m["stg_users"]).select("user_id", "visit_date", "webpages", "signup_at")


def join_visit_conversion_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit repeated once per conversion of its user, flagged as converted."""
    m = _m(spark, source_dir)
    return web.visit_conversion_flags(m["stg_visits"], m["stg_conversions"])


def join_user_web(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with visit summary, visits before signup and first visit."""
    m = _m(spark, source_dir)
    visits = m["stg_visits"].where(F.col("user_id").isNotNull())
    before = web.visits_before_signup(m["stg_users"], visits).withColumnRenamed("first_visit_date", "first_visit_before_signup")
    first = web.window_first_visit(visits).withColumnRenamed("first_visit_date", "first_visit_timestamp")
    return web.join_user_web(m["stg_users"], web.agg_user_visit_summary(visits), before, first)


# -- aggregates ----------------------------------------------------------------------


def agg_user_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id: conversions, first time, channel counts, greatest campaign name."""
    return users.agg_user_conversions(_m(spark, source_dir)["stg_conversions"])


def agg_user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id: visits, first and last visit."""
    return users.agg_user_visits(_m(spark, source_dir)["stg_visits"])


def agg_first_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id over exactly-paid rows: first time and least campaign name."""
    return subscriptions.agg_first_paid(_m(spark, source_dir)["stg_conversions"])


def agg_first_organic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id over exactly-organic rows: first time."""
    return subscriptions.agg_first_organic(_m(spark, source_dir)["stg_conversions"])


def agg_email_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id and staged campaign: events per status, first and last send date."""
    return email.agg_email_pivot(_m(spark, source_dir)["int_email_funnel"])


def agg_campaign_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign id and day: summed impressions, clicks and cost."""
    daily = campaigns.agg_campaign_daily(_m(spark, source_dir)["stg_campaign_performance"])
    return daily.select(
        "campaign_id", "year_month_day", "daily_impressions", "daily_clicks", F.col("daily_cost_dec").cast("double").alias("daily_cost")
    )


def agg_campaign_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised campaign name: conversions and exact distinct converting users."""
    return campaigns.agg_campaign_conversions(_m(spark, source_dir)["stg_conversions"])


def agg_visits_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user id: visits up to signup (pairs), first and last such visit."""
    m = _m(spark, source_dir)
    return web.visits_before_signup(m["stg_users"], m["stg_visits"])


def agg_webpage_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page value over the visit-conversion fan-out: visits, visitors, converting visits, rate."""
    m = _m(spark, source_dir)
    return web.webpage_metrics(m["stg_visits"], m["stg_conversions"])


def agg_user_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id: visits, distinct days and pages, first, last, span in days."""
    return web.agg_user_visit_summary(_m(spark, source_dir)["stg_visits"])


def window_first_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user id: the earliest visit and its page (ties to the least page, nulls last)."""
    return web.window_first_visit(_m(spark, source_dir)["stg_visits"].where(F.col("user_id").isNotNull()))


# -- scalar functions ----------------------------------------------------------------


def fn_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict casts of the user staging: flags to integers, signup day as a date."""
    return _m(spark, source_dir)["stg_users"].select("user_id", "user_bot", "internal_user", "signup_date", "signup_date_clean")


def fn_normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions with lower-cased type and name, and the trimmed lower-cased campaign key."""
    conv = RawTables(spark, source_dir).web_conversions
    return conv.select(
        "user_id",
        "signup_date",
        F.lower("conversion_type").alias("conversion_type"),
        F.lower("campaign_name").alias("campaign_name"),
        X.normalize_text("campaign_name").alias("campaign_key"),
    )


def fn_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits with the calendar date of their time."""
    return _m(spark, source_dir)["stg_visits"].select("user_id", "visit_date", X.to_day("visit_date").alias("visit_day"))


def fn_date_trunc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with signup month and year starts as zone-free timestamps."""
    return _m(spark, source_dir)["stg_users"].select(
        "user_id", X.month_start_ts("signup_date").alias("signup_month"), X.year_start_ts("signup_date").alias("signup_year")
    )


def fn_day_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with calendar-day differences between timestamps and dates."""
    return _m(spark, source_dir)["stg_users"].select(
        "user_id",
        X.day_diff("trial_date", "signup_date").alias("days_signup_to_trial"),
        X.day_diff("subscr_3m_date", "trial_date").alias("days_trial_to_3m"),
    )


def fn_date_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged users with plan end dates: 12 and 3 calendar months (month ends clamp) and 7 trial days."""
    return _m(spark, source_dir)["stg_users"].select(
        "user_id",
        F.add_months("subscr_12m_date", subscriptions.YEARLY_PLAN_MONTHS).alias("yearly_plan_end"),
        F.add_months("subscr_3m_date", subscriptions.MONTHLY_PLAN_MONTHS).alias("monthly_plan_end"),
        F.date_add(F.to_date("trial_date"), subscriptions.TRIAL_DAYS).alias("trial_end"),
    )


def fn_round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign metric rows with cost rounded to cents before any summing."""
    return _m(spark, source_dir)["stg_campaign_performance"].select("campaign_id", "year_month_day", "cost")


def fn_ratio_or_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email funnel percentages that are 0 when the denominator is 0."""
    return email_rates(spark, source_dir)


def fn_ratio_or_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page value: converting percentage that is null when there are no visits."""
    metrics = agg_webpage_metrics(spark, source_dir)
    return metrics.select(
        "webpages", X.percentage("converting_visits", "total_visits", zero_when_undefined=False).alias("conversion_rate")
    )


def fn_coalesce_zero(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user row: conversion and visit counts with 0 where nothing matched."""
    return _activity(spark, source_dir).select(
        "user_id",
        X.coalesce_zero("total_conversions").alias("total_conversions"),
        X.coalesce_zero("paid_conversions").alias("paid_conversions"),
        X.coalesce_zero("organic_conversions").alias("organic_conversions"),
        X.coalesce_zero("total_visits").alias("total_visits"),
    )


# -- quality checks ------------------------------------------------------------------


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated campaign ids of the staged campaign list, with their row counts."""
    return quality.dq_unique(_m(spark, source_dir)["stg_campaigns"], "campaign_id")


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every declared not-null rule: the number of null rows."""
    report = quality.quality_report(_m(spark, source_dir))
    return report.where(F.col("rule") == "not_null").select("model", "column_name", F.col("failures").alias("failing_rows"))


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their accepted list, per declared rule, with their row counts."""
    return quality.dq_accepted_values_failures(_m(spark, source_dir))


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child keys without a parent in the staged parent model."""
    return quality.dq_relationship_orphans(_m(spark, source_dir))


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared rules evaluated into one results table."""
    return quality.quality_report(_m(spark, source_dir))
