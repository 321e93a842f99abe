"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

A job reads the raw Parquet tables of ``source_dir``, runs its models on Spark and
returns the result DataFrame.  Jobs that publish (staged views) or store (marts,
reports) do so as part of the run, as their description says; stored tables go
under the session's warehouse folder.  Nothing is collected to the driver except
scalar counts and small summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .operators import activity, attribution, audits, campaigns, email, journeys, quality, subscriptions, web
from .operators.subscriptions import DEFAULT_AS_OF, PRICE_12M, PRICE_3M
from .plans import build
from .plans.models import Models
from .sources.raw import RawTables
from .sources.sinks import store_table


def _models(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Models:
    return Models(RawTables(spark, source_dir), as_of)


# -- staging and intermediate views ---------------------------------------------------


def _publish(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return build.publish_model_view(spark, source_dir, name)


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real users (no bots, no staff) with typed columns, published as view ``stg_users``."""
    return _publish(spark, source_dir, "stg_users")


def stg_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed web visits, every row kept, published as view ``stg_visits``."""
    return _publish(spark, source_dir, "stg_visits")


def stg_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions with lower-cased (untrimmed) type and campaign, view ``stg_conversions``."""
    return _publish(spark, source_dir, "stg_conversions")


def stg_email_sent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email sends with normalised campaign name, view ``stg_email_sent``."""
    return _publish(spark, source_dir, "stg_email_sent")


def stg_email_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email deliveries with normalised campaign name, view ``stg_email_delivered``."""
    return _publish(spark, source_dir, "stg_email_delivered")


def stg_email_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email opens (one row per open), view ``stg_email_opened``."""
    return _publish(spark, source_dir, "stg_email_opened")


def stg_email_clicked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email clicks, view ``stg_email_clicked``."""
    return _publish(spark, source_dir, "stg_email_clicked")


def stg_email_bounced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email bounces, view ``stg_email_bounced``."""
    return _publish(spark, source_dir, "stg_email_bounced")


def stg_email_spam(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spam reports, view ``stg_email_spam``."""
    return _publish(spark, source_dir, "stg_email_spam")


def stg_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign list with normalised name and status, view ``stg_campaigns``."""
    return _publish(spark, source_dir, "stg_campaigns")


def stg_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign metrics feed with cost rounded to cents, view ``stg_campaign_performance``."""
    return _publish(spark, source_dir, "stg_campaign_performance")


def stg_campaign_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Separate campaign cost feed, same cleaning, view ``stg_campaign_cost``."""
    return _publish(spark, source_dir, "stg_campaign_cost")


def int_email_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six email event tables as one tagged log, view ``int_email_funnel``."""
    return _publish(spark, source_dir, "int_email_funnel")


# -- marts ---------------------------------------------------------------------------


def _store_mart(spark: SparkSession, source_dir: str, name: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return build.build_model(_models(spark, source_dir, as_of), name)


def mart_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User profile mart, stored as table ``marts.mart_users``."""
    return _store_mart(spark, source_dir, "mart_users")


def mart_subscription_funnel(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Subscription funnel mart at ``as_of``, stored as ``marts.mart_subscription_funnel``."""
    return _store_mart(spark, source_dir, "mart_subscription_funnel", as_of)


def mart_email_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email engagement mart, stored as ``marts.mart_email_engagement``."""
    return _store_mart(spark, source_dir, "mart_email_engagement")


def mart_campaign_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily campaign analytics mart, stored as ``marts.mart_campaign_analytics``."""
    return _store_mart(spark, source_dir, "mart_campaign_analytics")


def mart_web_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web behaviour mart, stored as ``marts.mart_web_behavior``."""
    return _store_mart(spark, source_dir, "mart_web_behavior")


# -- builds and quality --------------------------------------------------------------


def full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model plus the quality report; one row per model with its row count."""
    return build.full_build(spark, source_dir)


def gated_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dependency-ordered build that skips models downstream of failing rules."""
    return build.gated_build(spark, source_dir)


def staging_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve staged views with their rule results."""
    return build.staging_layer_build(spark, source_dir)


def marts_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five marts over the current staged views, with their rule results."""
    return build.marts_layer_build(spark, source_dir)


def selected_model_build(
    spark: SparkSession, source_dir: str, model: str = "mart_subscription_funnel", prefix: str = "dev_ada_", as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """One model and everything it reads, built and tested in a developer's own schemas."""
    return build.selected_model_build(spark, source_dir, model, prefix, as_of)


def model_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every built model with its columns: type, descriptions and non-null rows."""
    return build.model_catalog(spark, source_dir)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 103 declared rules, one result row each, stored as ``quality.quality_report``."""
    report = quality.quality_report(_models(spark, source_dir))
    return store_table(report, build.QUALITY_LAYER, "quality_report")


def dq_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the key columns of staged users, user marts and campaigns."""
    return quality.dq_unique_keys(_models(spark, source_dir))


def dq_accepted_values_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending values of the eleven accepted-value rules, with their counts."""
    return quality.dq_accepted_values_failures(_models(spark, source_dir))


def dq_relationship_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event user ids and metric campaign ids with no parent in the staged models."""
    return quality.dq_relationship_orphans(_models(spark, source_dir))


# -- analyses ------------------------------------------------------------------------


def user_first_channel_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First paid and organic conversion per user id, with the least paid campaign name."""
    return subscriptions.user_first_channel_dates(_models(spark, source_dir)["stg_conversions"])


def visits_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staged user, visits up to the signup moment: pair count, first and last."""
    m = _models(spark, source_dir)
    return web.visits_before_signup(m["stg_users"], m["stg_visits"])


def visit_conversion_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every visit repeated once per conversion of its user, flagged as converted."""
    m = _models(spark, source_dir)
    return web.visit_conversion_flags(m["stg_visits"], m["stg_conversions"])


def webpage_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page value: visits, visitors and converting visits over the visit-conversion fan-out."""
    m = _models(spark, source_dir)
    return web.webpage_metrics(m["stg_visits"], m["stg_conversions"])


def web_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per day split into real, excluded, unknown and anonymous visitors."""
    m = _models(spark, source_dir)
    return web.web_daily_traffic(m["stg_visits"], m.raw.members, m["stg_users"])


def landing_page_trial_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first-visit page: real users, trial starters, trial rate, median days to signup."""
    return web.landing_page_trial_rates(_models(spark, source_dir)["mart_web_behavior"])


def top_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 ids with the most visit rows, with bot flag and share of all visits."""
    m = _models(spark, source_dir)
    return web.top_visitors(m["stg_visits"], m.raw.members)


def top_pages_by_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most visited page values of each month."""
    return web.top_pages_by_visits(_models(spark, source_dir)["stg_visits"])


def hourly_heavy_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids with at least 100 visits in one clock hour, a crawler signal."""
    m = _models(spark, source_dir)
    return web.hourly_heavy_visitors(m.raw.site_visits, m.raw.members)


def web_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits grouped into sessions split by 30 minutes of inactivity."""
    from .operators import sessions

    return sessions.web_sessions(_models(spark, source_dir)["stg_visits"])


def email_campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per email campaign: real users reached, event counts per step and funnel rates."""
    m = _models(spark, source_dir)
    return email.email_campaign_performance(m["stg_users"], m["int_email_funnel"])


def email_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email events, recipients and campaigns per day and status."""
    return email.email_daily_activity(_models(spark, source_dir)["int_email_funnel"])


def email_never_opened_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real users with delivered but never opened email of a campaign."""
    return email.email_never_opened_users(_models(spark, source_dir)["mart_email_engagement"])


def campaign_lifetime_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign id: lifetime traffic, spend and conversions counted once, with unit ratios."""
    m = _models(spark, source_dir)
    return campaigns.campaign_lifetime_performance(m["stg_campaigns"], m["stg_campaign_performance"], m["stg_conversions"])


def campaign_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign id and month: summed metrics of the metrics feed."""
    return campaigns.campaign_monthly_performance(_models(spark, source_dir)["stg_campaign_performance"])


def campaign_daily_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily metrics per campaign id between its first and last day."""
    return campaigns.campaign_daily_filled(_models(spark, source_dir)["stg_campaign_performance"])


def campaign_feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign days where the metrics feed and the cost feed disagree or one is missing."""
    m = _models(spark, source_dir)
    return campaigns.campaign_feed_reconciliation(m["stg_campaign_performance"], m["stg_campaign_cost"])


def campaign_status_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign ids listed more than once, with their statuses and names."""
    return campaigns.campaign_status_conflicts(_models(spark, source_dir)["stg_campaigns"])


def campaign_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised campaign names shared by several campaign ids."""
    return campaigns.campaign_name_collisions(_models(spark, source_dir)["stg_campaigns"])


def campaign_return_on_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan revenue attributed to each campaign id against its lifetime spend."""
    m = _models(spark, source_dir)
    return campaigns.campaign_return_on_spend(
        m["stg_campaigns"], m["stg_campaign_performance"], m["stg_conversions"], m["stg_users"], PRICE_3M, PRICE_12M
    )


def signup_cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: users reaching each milestone and the rates."""
    return subscriptions.signup_cohort_funnel(_models(spark, source_dir)["stg_users"])


def funnel_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel stage counts per acquisition channel and registration type."""
    return subscriptions.funnel_by_segment(_models(spark, source_dir)["mart_subscription_funnel"])


def funnel_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distribution of the five funnel day gaps."""
    return subscriptions.funnel_duration_percentiles(_models(spark, source_dir)["mart_subscription_funnel"])


def monthly_active_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts at every month end from 2019-01 to 2023-03."""
    return subscriptions.monthly_active_subscribers(_models(spark, source_dir)["stg_users"])


def subscription_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan starts and revenue per month at the package prices."""
    return subscriptions.subscription_revenue_by_month(_models(spark, source_dir)["stg_users"])


def conversion_channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions and converting users per month and channel, with an 'other' and a 'missing' channel."""
    return audits.conversion_channel_mix_monthly(_models(spark, source_dir)["stg_conversions"])


def user_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One combined row per real user: acquisition, funnel, conversions, visits and email totals."""
    return audits.user_360(_models(spark, source_dir))


# -- raw-table audits ----------------------------------------------------------------


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the twelve raw tables."""
    return audits.raw_column_profile(RawTables(spark, source_dir))


def duplicate_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return audits.duplicate_event_audit(RawTables(spark, source_dir))


def excluded_user_event_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows of kept, excluded, unknown and missing users, per event source."""
    return audits.excluded_user_event_share(_models(spark, source_dir))


def members_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users with repeated export rows collapsed, stored as ``clean.members_dedup``."""
    deduped = audits.members_dedup(RawTables(spark, source_dir).members)
    return store_table(deduped, "clean", "members_dedup")


def members_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user rows breaking the declared user rules, with their reasons; clean and quarantine tables are stored."""
    from .operators import validation

    return validation.members_validation_job(RawTables(spark, source_dir).members)


def event_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing row counts per event table and rule; clean and quarantine tables are stored."""
    from .operators import validation

    return validation.event_validation_job(RawTables(spark, source_dir))


def duplicate_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked through shared e-mail addresses or phone numbers, as connected groups."""
    from .operators import graph

    return graph.duplicate_account_groups(RawTables(spark, source_dir).members)


def approx_page_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page value: exact visits and estimated distinct visitors (bounded memory)."""
    return audits.approx_page_unique_visitors(_models(spark, source_dir)["stg_visits"])


def approx_campaign_unique_converters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised campaign name: exact conversions and estimated distinct converters."""
    return audits.approx_campaign_unique_converters(_models(spark, source_dir)["stg_conversions"])


def approx_days_to_conversion_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from signup to first conversion."""
    return audits.approx_days_to_conversion_quantiles(_models(spark, source_dir)["mart_users"])


def approx_daily_unique_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit day: exact visits and estimated distinct visitors."""
    return audits.approx_daily_unique_visitors(_models(spark, source_dir)["stg_visits"])


# -- learned scores ------------------------------------------------------------------


def bot_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bot score per raw member id, learned from the recorded flag; holdout AUC in ``ml.bot_classifier_metrics``."""
    from .ml import scoring

    return scoring.bot_classifier(RawTables(spark, source_dir)).scores


def subscription_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase score per trial user; holdout AUC in ``ml.subscription_propensity_metrics``."""
    from .ml import scoring

    return scoring.subscription_propensity(RawTables(spark, source_dir)).scores


def email_open_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open score per delivered (user, campaign) pair; holdout AUC in ``ml.email_open_propensity_metrics``."""
    from .ml import scoring

    m = _models(spark, source_dir)
    return scoring.email_open_propensity(m.raw, m["mart_email_engagement"]).scores


# -- further analyses ----------------------------------------------------------------


def user_reactivations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: real users whose site visits resume after more than 90 days without one."""
    m = _models(spark, source_dir)
    return web.user_reactivations(m["stg_users"], m["stg_visits"])


def email_send_hour_open_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open rate of campaigns by weekday and hour of their first send to each real user."""
    m = _models(spark, source_dir)
    return email.email_send_hour_open_rates(m["stg_users"], m["int_email_funnel"])


def campaign_attribution_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign id and metrics day: conversions within the seven days after it."""
    m = _models(spark, source_dir)
    return campaigns.campaign_attribution_windows(m["stg_campaigns"], m["stg_campaign_performance"], m["stg_conversions"])


def campaign_spend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign days whose cost or clicks are far from those of the 28 days before, to catch feed errors."""
    return campaigns.campaign_spend_anomalies(_models(spark, source_dir)["stg_campaign_performance"])


def trial_conversion_by_channel_and_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trial users who buy the 3-month plan, per acquisition channel and first page."""
    m = _models(spark, source_dir)
    return journeys.trial_conversion_by_channel_and_landing(m["stg_users"], m["stg_conversions"], m["stg_visits"])


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where real users go next from each page, and where they leave."""
    m = _models(spark, source_dir)
    return journeys.page_transitions(m["stg_users"], m["stg_visits"])


def visit_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup month: share of users who still visit the site in each later month."""
    m = _models(spark, source_dir)
    return journeys.visit_retention_by_cohort(m["stg_users"], m["stg_visits"])


def plan_expiry_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of ending 3-month plans: users who took the yearly plan in time, later or never."""
    return journeys.plan_expiry_outcomes(_models(spark, source_dir)["stg_users"], DEFAULT_AS_OF)


def multi_touch_plan_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan revenue split over the campaign conversions and email clicks that came before each purchase."""
    m = _models(spark, source_dir)
    return journeys.multi_touch_plan_revenue(m["stg_users"], m["stg_conversions"], m["stg_email_clicked"], PRICE_3M, PRICE_12M)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: real users active on the site on it, within 7 and within 28 days."""
    m = _models(spark, source_dir)
    return activity.rolling_active_users(m["stg_users"], m["stg_visits"])


def trial_to_plan_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trial users still without a plan after each number of days, per acquisition channel."""
    m = _models(spark, source_dir)
    return activity.trial_to_plan_curve(m["stg_users"], m["stg_conversions"], DEFAULT_AS_OF)


def engagement_by_subscription_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, email opens and clicks by the subscription status that users held on the day."""
    m = _models(spark, source_dir)
    return activity.engagement_by_subscription_status(m["stg_users"], m["stg_visits"], m["stg_email_opened"], m["stg_email_clicked"], DEFAULT_AS_OF)


def email_message_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Email funnel rates over single messages, so that repeated opens do not inflate them."""
    m = _models(spark, source_dir)
    return email.email_message_funnel(m["stg_users"], m["int_email_funnel"])


def campaign_removal_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan buyers credited to ad and email campaigns by the purchases that would be lost without each."""
    m = _models(spark, source_dir)
    return attribution.campaign_removal_effect(m["stg_users"], m["stg_conversions"], m["stg_email_clicked"])


def cohort_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many months the plans of a month's new users take to pay back that month's ad spend."""
    m = _models(spark, source_dir)
    return attribution.cohort_payback(m["stg_users"], m["stg_campaign_performance"], DEFAULT_AS_OF, PRICE_3M, PRICE_12M)


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real users in six groups of similar behaviour; the groups' profiles are stored beside them."""
    from .ml import segments

    m = _models(spark, source_dir)
    features = segments.segment_features(*[m[f"stg_{n}"] for n in ("users", "visits", "conversions", "email_opened", "email_clicked")])
    return segments.store_user_segments(features)
