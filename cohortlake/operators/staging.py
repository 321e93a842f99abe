"""Staging: one cleaning step per raw table.

Each function takes the raw DataFrame and returns the staged one.  Staging keeps
every row (repeated rows included) except in ``stg_users``, which keeps only real
users.  Nothing here shuffles: every step is a projection or a filter that Catalyst
fuses into the Parquet scan.

The steps are written as SQL expressions, because a view that outlives its session
is stored as the text of a query: the views and the DataFrames share them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from ..sources.raw import RawTables, raw_path
from ..sources.schemas import EMAIL_EVENTS

USER_ID_MAX_LENGTH = 9

#: Real users; a null in either flag drops the row.
REAL_USER = "user_bot = false and internal_user = 0"

VISIT_COLUMNS = ("user_id", "visit_date", "webpages")
CONVERSION_COLUMNS = (
    "user_id",
    "signup_date",
    "lower(conversion_type) as conversion_type",
    "lower(campaign_name) as campaign_name",
    "year_month_day",
)
CAMPAIGN_COLUMNS = (
    "campaign_id",
    "lower(trim(campaign_name)) as campaign_name",
    "lower(trim(campaign_status)) as campaign_status",
)
CAMPAIGN_METRIC_COLUMNS = ("campaign_id", "year_month_day", "impressions", "clicks", "round(cost, 2) as cost")


def user_columns(max_id_length: int = USER_ID_MAX_LENGTH) -> tuple[str, ...]:
    """Typed user columns; reading an id longer than ``max_id_length`` characters fails (it is never truncated)."""
    too_long = f"raise_error(concat('user_id longer than {max_id_length} characters: ', user_id))"
    return (
        f"if(length(user_id) > {max_id_length}, {too_long}, user_id) as user_id",
        "email",
        "phone",
        "age",
        "registration_type",
        "cast(user_bot as bigint) as user_bot",
        "cast(internal_user as bigint) as internal_user",
        "login_duration",
        "signup_date",
        "signup_date_new as signup_date_clean",
        "trial_date",
        "subscr_3m_date",
        "subscr_12m_date",
        "marketing_12m_subscr",
    )


def email_columns(time_column: str) -> tuple[str, ...]:
    return ("user_id", "lower(trim(emails)) as emails", time_column)


def filter_real_users(members: DataFrame) -> DataFrame:
    """Keep rows whose ``user_bot`` is false and ``internal_user`` is 0; a null in either drops the row."""
    return members.where(REAL_USER)


def stg_users(members: DataFrame, max_id_length: int = USER_ID_MAX_LENGTH) -> DataFrame:
    """Real users with typed columns; ``signup_date_new`` becomes ``signup_date_clean``."""
    return filter_real_users(members).selectExpr(*user_columns(max_id_length))


def stg_visits(site_visits: DataFrame) -> DataFrame:
    """Typed visits; ids are not trimmed and ``webpages`` stays one opaque string."""
    return site_visits.selectExpr(*VISIT_COLUMNS)


def stg_conversions(web_conversions: DataFrame) -> DataFrame:
    """Lower-case conversion type and campaign name, without trimming."""
    return web_conversions.selectExpr(*CONVERSION_COLUMNS)


def stg_email_events(raw_events: DataFrame, time_column: str) -> DataFrame:
    """Clean one email event table: trim spaces from and lower-case the campaign name."""
    return raw_events.selectExpr(*email_columns(time_column))


def stg_campaign_metrics(feed: DataFrame) -> DataFrame:
    """Campaign metrics with each row's cost rounded to cents (halves away from zero)."""
    return feed.selectExpr(*CAMPAIGN_METRIC_COLUMNS)


# Staged model name -> (raw table, status tag, time column).
EMAIL_MODELS: dict[str, tuple[str, str, str]] = {
    "stg_email_sent": EMAIL_EVENTS[0],
    "stg_email_delivered": EMAIL_EVENTS[1],
    "stg_email_opened": EMAIL_EVENTS[2],
    "stg_email_clicked": EMAIL_EVENTS[3],
    "stg_email_bounced": EMAIL_EVENTS[4],
    "stg_email_spam": EMAIL_EVENTS[5],
}

STAGING_SOURCES: dict[str, str] = {
    "stg_users": "members",
    "stg_visits": "site_visits",
    "stg_conversions": "web_conversions",
    **{model: table for model, (table, _, _) in EMAIL_MODELS.items()},
    "stg_campaigns": "ad_campaigns",
    "stg_campaign_performance": "ad_performance",
    "stg_campaign_cost": "ad_costs",
}

STAGING_MODELS: tuple[str, ...] = tuple(STAGING_SOURCES)


def staged_columns(model: str) -> tuple[str, ...]:
    if model in EMAIL_MODELS:
        return email_columns(EMAIL_MODELS[model][2])
    return {
        "stg_users": user_columns(),
        "stg_visits": VISIT_COLUMNS,
        "stg_conversions": CONVERSION_COLUMNS,
        "stg_campaigns": CAMPAIGN_COLUMNS,
        "stg_campaign_performance": CAMPAIGN_METRIC_COLUMNS,
        "stg_campaign_cost": CAMPAIGN_METRIC_COLUMNS,
    }[model]


def stage(raw: RawTables, model: str) -> DataFrame:
    """Build one staged model from the raw tables."""
    table = raw[STAGING_SOURCES[model]]
    return (filter_real_users(table) if model == "stg_users" else table).selectExpr(*staged_columns(model))


def staged_query(source_dir: str, model: str) -> str:
    """The query of one staged model over the raw files of ``source_dir``."""
    path = raw_path(source_dir, STAGING_SOURCES[model]).replace("`", "``")
    condition = f" WHERE {REAL_USER}" if model == "stg_users" else ""
    return f"SELECT {', '.join(staged_columns(model))} FROM parquet.`{path}`{condition}"


def _event_columns(model: str) -> tuple[str, ...]:
    _, status, time_column = EMAIL_MODELS[model]
    return ("user_id", "emails", f"'{status}' as email_status", f"{time_column} as event_timestamp", f"to_date({time_column}) as event_date")


def int_email_funnel(staged_email: dict[str, DataFrame]) -> DataFrame:
    """Unify the six staged email tables into one tagged log (UNION ALL, repeats kept)."""
    return reduce(DataFrame.unionByName, [staged_email[model].selectExpr(*_event_columns(model)) for model in EMAIL_MODELS])


def email_funnel_query(staging_schema: str) -> str:
    """The query of the unified email log over the staged views of ``staging_schema``."""
    return " UNION ALL ".join(f"SELECT {', '.join(_event_columns(model))} FROM {staging_schema}.{model}" for model in EMAIL_MODELS)
